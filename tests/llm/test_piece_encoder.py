"""SentencePiece ids against the library itself."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from swaplens.llm.piece_encoder import decode_pieces, default_piece_model, encode_pieces, piece_encoder, processor
from swaplens.llm.tokens import pack_ids

# Pieces that overlap, byte fallback, runs of blanks, names of special tokens.
PARTS = ["the", "re", "in", "ing", " ", "  ", "   ", "\n", "\t", "▁", "é", "ß", "中", "​", "\x00", "<s>", "<0x0A>", "12", "''", "."]


@given(st.one_of(st.text(), st.lists(st.sampled_from(PARTS), max_size=30).map("".join)))
@settings(max_examples=600, deadline=None)
def test_ids_are_the_library_s(text):
    model = default_piece_model()
    assert piece_encoder(model).encode(text) == pack_ids(processor(model).encode(text))


def test_long_words_take_linear_time():
    model = default_piece_model()
    for word in ("ab" * 60_000, " " * 90_000 + "x", "thein" * 30_000):
        assert piece_encoder(model).encode(word) == pack_ids(processor(model).encode(word))


def test_tables_of_texts(spark):
    texts = ["The cat  sat.\n", None, "", "中文 ☃", "The cat  sat.\n", " a"]
    docs = spark.createDataFrame([(i // 2, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, ids int")
    library = processor(default_piece_model())
    rows = decode_pieces(encode_pieces(docs, default_piece_model()), default_piece_model()).collect()
    assert sorted((r.doc_id, r.ids, r.text) for r in rows) == sorted((i // 2, library.encode(t or ""), t or "") for i, t in enumerate(texts))
    assert encode_pieces(docs.limit(0), default_piece_model()).count() == 0
