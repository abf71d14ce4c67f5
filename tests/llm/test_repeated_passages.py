"""Repeated passages against a direct search of every string of 100 bytes."""

import hashlib
import random

import numpy as np

from logtide.llm.repeated_passages import drop_repeated_passages, repeated_passages_from_tables, suffix_order
from logtide.session import read_table


def expected(rows):
    seen, result = set(), {}
    for i, text in sorted(rows):
        raw = (text or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        for s in range(len(raw) - 99):
            if (part := raw[s : s + 100]) in seen:
                gone[s : s + 100] = True
            seen.add(part)
        kept = bytes(b for b, g in zip(raw, gone, strict=False) if not g)
        result[i] = (len(raw), int(gone.sum()), int((np.diff(np.concatenate([[False], gone]).astype(int)) == 1).sum()), hashlib.sha256(kept).hexdigest())
    return result


def found(frame):
    return {r["doc_id"]: (r["n_bytes"], r["n_bytes"] - len(r["kept"]), len(r["spans"]), hashlib.sha256(r["kept"]).hexdigest()) for r in frame.collect()}


def test_suffix_order_is_sorted():
    draw = random.Random(2)
    strings = ["".join(draw.choice("abbc") for _ in range(draw.randrange(1, 30))) for _ in range(60)] + ["aaaaaaaa", "bbbb"]
    text = np.frombuffer("\0".join([*strings, ""]).encode(), np.uint8)
    joined = text.tobytes()
    order = suffix_order(text, 40)
    assert sorted(order.tolist()) == list(range(len(text)))
    suffixes = [joined[i : joined.index(b"\0", i)] for i in order]
    assert suffixes == sorted(suffixes)


def test_stored_documents(spark, tables_dir):
    rows = [tuple(r) for r in read_table(spark, tables_dir, "documents").select("doc_id", "text").collect()]
    got = {r["doc_id"]: tuple(r)[1:] for r in repeated_passages_from_tables(spark, tables_dir).collect()}
    assert got == expected(rows)


def test_small_rows(spark):
    # Text made up for this test.
    draw = random.Random(4)
    words = ["é", "a", "bb", "the", "Über", "x" * 30, "\n", "="]
    passages = [" ".join(draw.choice(words) for _ in range(60)) for _ in range(6)]
    rows = [(i, " ".join(draw.choice(passages)[draw.randrange(40) :] for _ in range(draw.randrange(4)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "=" * 99), (103, "=" * 350), (104, "=" * 100), (105, rows[3][1]), (106, "ab" * 40_000), (-5, passages[0])]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, own int")
    assert found(drop_repeated_passages(docs)) == expected(rows)


def test_no_documents(spark):
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
