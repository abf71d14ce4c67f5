"""Piece ids equal those of the model's own library, and decode to the text."""

import os

import pandas as pd
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from logtide.llm.pieces import TEXTS, PieceEncoder, decode_pieces, encode_pieces, in_parts, pieces_from_tables
from logtide.session import read_table

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
library = sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def encoder():
    with open(MODEL, "rb") as file:
        return PieceEncoder(file.read())


def test_every_piece_encodes_as_in_the_library(encoder):
    texts = [library.id_to_piece(i).replace("▁", " ") for i in range(259, library.get_piece_size())]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == library.encode(text), text


def test_stored_documents(encoder, spark, tables_dir):
    texts = [r["text"] for r in read_table(spark, tables_dir, "documents").select("text").collect() if r["text"]]
    # Odd text, made up for this test.
    texts += ["", " ", "   a    b\n\n  c\t d ", "for (int i = 0; i < n; ++i) { return internationalisation; }", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "======----////", "日本語のテキスト é😀́ \x00", "1234567890 3.14159"]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == library.encode(text), text[:80]
        assert encoder.decode(ids) == text


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aeinrst tionhe.,é\n-=_0"), max_size=40))
def test_any_text(text):
    global _shared
    try:
        own = _shared
    except NameError:
        with open(MODEL, "rb") as file:
            own = _shared = PieceEncoder(file.read())
    assert own.encode([text])[0].tolist() == library.encode(text)


def test_rows(spark, tables_dir):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "two  words", 5), (3, "two  words", 5), (None, "long " * 100_000, 5)], "doc_id long, text string, decoded int")
    rows = decode_pieces(encode_pieces(docs, MODEL), MODEL, text_col="back").collect()
    assert [r["back"] for r in rows] == [r["text"] for r in rows] and rows[0]["ids"] is None and rows[2]["ids"] == library.encode("two  words")
    assert encode_pieces(docs.limit(0), MODEL).count() == 0
    assert pieces_from_tables(spark, tables_dir).where("NOT round_trip").count() == 0


def test_large_batches_are_taken_in_parts():
    batches = [pd.Series(range(2 * TEXTS + 1)), pd.Series([], dtype=int), pd.Series([7])]
    parts = list(in_parts(iter(batches)))
    assert max(map(len, parts)) == TEXTS and pd.concat(parts).tolist() == [*range(2 * TEXTS + 1), 7]
