"""Token encoding, the block coder, token files and packing."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from swaplens.llm import tokens
from swaplens.llm.packing import cut_pieces, pack, plan_patterns
from swaplens.llm.token_coder import decode_block, encode_block
from swaplens.llm.token_files import read_token_files, write_token_files
from swaplens.llm.tokens import TextEncoder, default_tokenizer, pack_ids, text_encoder

TEXTS = ["The cat's mat, 12.5%!", None, "", "Été über Straße\n\nΣας ΑΣ İx", "a" * 5000 + " b", "x " * 9000, "<|endoftext|> é"]


@given(st.text())
@settings(max_examples=200, deadline=None)
def test_cached_chunks_give_the_library_s_ids(text):
    encoder = text_encoder(default_tokenizer())
    assert encoder.encode(text) == encoder._chunks._whole(text)


@given(st.lists(st.none() | st.text() | st.text(" \nabAÉσΣ.,'<|>1", max_size=30), max_size=8), st.integers(0, 3))
@settings(max_examples=200, deadline=None)
def test_a_column_is_encoded_like_its_texts(column, start):
    encoder = text_encoder(default_tokenizer())
    got = encoder.encode_column(pa.array(column, pa.string()).slice(start)).to_pylist()
    assert got == [encoder._chunks._whole(t or "") for t in column[start:]]


def test_a_column_needs_one_library_call_per_different_word(monkeypatch):
    encoder, calls = TextEncoder(default_tokenizer()), []
    word = encoder._chunks._word
    monkeypatch.setattr(tokens, "CACHED_CHUNKS", 0)  # as when the cache is full
    monkeypatch.setattr(encoder._chunks, "_word", lambda w: calls.append(w) or word(w))
    encoder.encode_column(pa.array(["rareword otherword rareword", None, "otherword\nrareword"] * 50))
    assert sorted(calls) == ["otherword", "rareword"]


@given(st.lists(st.integers(0, 49407), max_size=600), st.integers(1, 4))
@settings(max_examples=60, deadline=None)
def test_block_round_trip(ids, times):
    data = np.array(ids * times, np.uint32)
    assert np.array_equal(decode_block(encode_block(data)), data)


def test_damaged_block_is_refused():
    block = bytearray(encode_block(np.arange(1000, dtype=np.uint32)))
    block[-3] ^= 1
    with pytest.raises(ValueError):
        decode_block(bytes(block))


def test_token_files_round_trip(spark, tmp_dir):
    docs = spark.createDataFrame([(7 * i % 11, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, start int")
    path = os.path.join(tmp_dir, "corpus")
    write_token_files(docs, default_tokenizer(), path)
    encoder, start = text_encoder(default_tokenizer()), 0
    got = {r.doc_id: r for r in read_token_files(spark, path, with_ids=True).collect()}
    for doc_id, text in sorted((7 * i % 11, t) for i, t in enumerate(TEXTS)):
        ids = encoder.encode(text or "") + pack_ids([2])
        assert (got[doc_id].start, got[doc_id].n_tokens, bytes(got[doc_id].ids)) == (start, len(ids) // 4, ids)
        start += len(ids) // 4


def test_plan_fills_exact_gaps():
    assert sum(n for _, n in plan_patterns({6: 2, 4: 1, 3: 1, 1: 1}, 10)) == 2
    counts = {i: 3 for i in range(1, 50)}
    plan = plan_patterns(counts, 64)
    used = {x: sum(p.count(x) * n for p, n in plan) for x in counts}
    assert used == counts and all(sum(p) <= 64 for p, _ in plan)
    assert sum(n for _, n in plan) == -(-sum(k * n for k, n in counts.items()) // 64)


def test_packed_pieces_are_gapless(spark):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS * 3)], "doc_id long, text string, offset int")
    rows = pack(cut_pieces(docs, default_tokenizer())).collect()
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048 and {r.doc_id for r in rows} == set(range(len(TEXTS) * 3))
    assert pack(cut_pieces(docs.limit(0), default_tokenizer())).count() == 0


def test_packing_keeps_columns_of_any_name(spark):
    items = spark.createDataFrame([(i, 5 * i, f"t{i}", 1 + i % 7) for i in range(60)], "n long, shard long, `item.x` string, length int")
    rows = pack(items.repartition(3), capacity=8).collect()
    assert rows[0].asDict().keys() == {"n", "shard", "item.x", "length", "sequence_id", "offset"}
    assert sorted((r.n, r.shard, r["item.x"], r.length) for r in rows) == [(i, 5 * i, f"t{i}", 1 + i % 7) for i in range(60)]
    places = {(r.sequence_id, r.offset + k) for r in rows for k in range(r.length)}
    assert len(places) == sum(r.length for r in rows) and max(at for _, at in places) < 8
