"""Fill-in-the-middle examples against a plain reading by regular expressions.

All texts are made up for the test.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtide.llm.infilling import CharacterIndex, infilling_examples, restored_text

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
ODD = [None, "", " ", "\n\t ", "a", " a", "a ", "é", "日本 語 x  ", "😀😀 b\x1fc\x85d", "has <P> in it", "near < S> miss <<M", "<", "a <S", "no\x00w"]


def plain_example(own, text):
    """The same by slices of a string: n, form, prefix and middle length, example."""
    text = text or ""
    digest = hashlib.sha256(f"42:{own}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    units = UNITS.findall(text)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = (len("".join(units[:k])) for k in sorted([h[0] % (n + 1), h[1] % (n + 1)]))
    if h[3] % 100 < 80:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def made_up_texts():
    rng = random.Random(5)
    return [*ODD, *("".join(rng.choices("ab é語😀<>\n\t.", k=rng.randrange(60))) for _ in range(300)), "word é " * 200_000]


@pytest.fixture(scope="module")
def rows(spark):
    return list(enumerate(made_up_texts()))


def test_equals_plain_reading_and_restores(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in [*rows, rows[5], rows[20]]], "doc_id long, text string, form string, n int")
    found = infilling_examples(docs).withColumn("back", restored_text(F.col("example"), F.col("form"))).collect()
    assert len(found) == len(rows) + 2
    texts = dict(rows)
    for r in found:
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["example"]) == plain_example(r["doc_id"], texts[r["doc_id"]])
        assert r["back"] == (texts[r["doc_id"]] or "")
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_cuts_between_characters_restore(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = infilling_examples(docs, by_words=False, percent=100, suffix_first_percent=50).withColumn("back", restored_text(F.col("example"), F.col("form"))).collect()
    texts = dict(rows)
    for r in found:
        text = texts[r["doc_id"]] or ""
        assert (r["n"], r["back"]) == (len(text), text)
        if r["form"] != "plain":
            assert r["example"].endswith("<M>" + text[r["prefix_chars"] :][: r["middle_chars"]])


def test_text_ids_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([("a", "one two"), (None, "one two"), (None, None)], "doc_id string, text string")
    assert infilling_examples(docs).count() == 3
    assert infilling_examples(docs.where("false")).collect() == []


def test_index_converts_both_ways():
    text = "aé語b😀"
    index = CharacterIndex(np.frombuffer(text.encode(), np.uint8))
    characters = np.arange(len(text) + 1)
    cuts = np.array([len(text[:k].encode()) for k in characters])
    assert (index.to_bytes(characters) == cuts).all() and (index.to_characters(cuts) == characters).all()


def test_markers_that_could_overlap_are_refused(spark):
    with pytest.raises(ValueError):
        infilling_examples(spark.createDataFrame([(1, "a")], "doc_id long, text string"), markers=("<P>", "<<", "<M>"))
