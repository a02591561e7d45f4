"""Stages of the corpus pipeline, on small made-up texts."""

from __future__ import annotations

import corpus_pipeline
from swaplens.llm.tokens import default_tokenizer, text_encoder


def test_packed_sequences_hold_the_token_ids(spark, tmp_dir):
    texts = {1: "A short text.", 2: "word " * 5000, 3: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = corpus_pipeline.pack_sequences(spark, docs, tmp_dir).collect()
    encoder = text_encoder(default_tokenizer())
    for doc_id, text in texts.items():
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert b"".join(r.ids for r in pieces) == encoder.encode(text) + bytes(4)
        assert all(len(r.ids) == 4 * r.length for r in pieces)


def test_short_benchmark_items_drop_no_documents(spark, tmp_dir):
    passage = "one two three four five six seven eight nine ten"
    items = spark.createDataFrame([(1, "the"), (2, passage)], "item_id long, text string")
    items.write.parquet(f"{tmp_dir}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "the boats lay in the harbour"), (2, f"the count: {passage}")], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_benchmark_passages(spark, docs, tmp_dir).collect()] == [1]
