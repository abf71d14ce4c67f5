"""Packing: whole documents, gapless sequences, nearly as few as there can be; token ids equal the tokenizer's own."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from logtide.llm.packing import best_pattern, pack_documents, plan_sequences
from logtide.llm.token_ids import WordIds
from logtide.session import read_table

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_ids_equal_whole_text_ids(spark, tables_dir):
    texts = [r["text"] for r in read_table(spark, tables_dir, "documents").select("text").limit(200).collect()]
    # Deliberately odd text, made up for this test.
    texts += ["", " ", "It's don't WE'LL x'S", "a<|endoftext|>b <|ENDOFTEXT|> c", "Ünï code x\x1cy\x85z é ΑΣ İ ① ½ 12ab!!", "tab\tnew\n\nline...,,\r\nend."]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    own = WordIds(open(TOKENIZER, encoding="utf-8").read())
    for text, ids in zip(texts, own.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text[:80]


class CountedTexts:
    """A tokenizer that counts the texts it is given."""

    def __init__(self, tokenizer):
        self.tokenizer, self.texts = tokenizer, 0

    def __getattr__(self, name):
        def call(texts, **options):
            self.texts += len(texts)
            return getattr(self.tokenizer, name)(texts, **options)

        return call


def test_new_words_are_encoded_together():
    letters = "abcdefghijklmnop"
    # Words made up for this test; the last ones turn into several tokens' worth of text when lower-cased.
    words = [a + b + c + end for a in letters for b in letters for c in "éxyz" for end in ("", ",")] + ["İ", "İ,", "aİb", "½", "x½,"]
    own = WordIds(open(TOKENIZER, encoding="utf-8").read())
    plain = own.tokenizer
    own.tokenizer = CountedTexts(plain)
    (ids,) = own.encode([" ".join(words)])
    assert np.frombuffer(ids, "<u4").tolist() == plain.encode(" ".join(words), add_special_tokens=False).ids
    assert own.tokenizer.texts < len(words) / 20


def test_older_words_are_not_encoded_again():
    own = WordIds(open(TOKENIZER, encoding="utf-8").read())
    own.encode(["kalomera tivonesku ,"])
    own.older, own.known = own.known, {}
    plain = own.tokenizer
    own.tokenizer = CountedTexts(plain)
    (ids,) = own.encode(["kalomera, tivonesku,"])
    assert np.frombuffer(ids, "<u4").tolist() == plain.encode("kalomera, tivonesku,", add_special_tokens=False).ids
    assert own.tokenizer.texts == 0


def check_plan(histogram, capacity):
    plan = plan_sequences(histogram, capacity)
    packed = {}
    for count, slots in plan:
        assert count > 0 and sum(length * n for length, n in slots) <= capacity
        for length, n in slots:
            packed[length] = packed.get(length, 0) + count * n
    assert packed == {k: v for k, v in histogram.items() if v}
    return sum(count for count, _ in plan)


def test_best_pattern_fills_the_sequence():
    worth = np.zeros(64)
    worth[[29, 33, 9]] = 3, 3.4, 0.5
    assert np.flatnonzero(best_pattern(worth)).tolist() == [29, 33]


@pytest.mark.parametrize("seed", range(3))
def test_plans_are_near_the_lower_bound(seed):
    lengths = np.random.default_rng(seed).lognormal(6.5, 1, 50_000).astype(int).clip(1, 4096)
    histogram = dict(zip(*[x.tolist() for x in np.unique(lengths, return_counts=True)], strict=True))
    assert check_plan(histogram, 4096) <= 1.002 * lengths.sum() / 4096 + 1


def test_few_lengths_with_very_many_documents():
    draw = random.Random(1)
    histogram = {draw.randint(1, 4096): draw.randint(1, 10 ** draw.randint(0, 9)) for _ in range(600)}
    check_plan(histogram, 4096)


def test_small_and_hard_histograms():
    assert check_plan({4096: 3, 1: 1}, 4096) == 4
    assert check_plan({1: 10_000_000}, 4096) == -(-10_000_000 // 4096)
    assert check_plan({}, 4096) == 0
    assert check_plan({2049: 10, 2047: 10}, 4096) == 10


def test_packed_rows(spark):
    # Texts made up for this test.
    rows = [(0, None, 1), (1, "", 1), (2, "word " * 10_000, 1), (3, "Hello, world.", 1), (3, "Hello, world.", 1), (None, "x y z", 1)] + [(10 + i, "some text " * (i * 7), 1) for i in range(150)]
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, piece int"), TOKENIZER).toPandas()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = sorted(
        (str(i), n, n * 4096, len(cut), zlib.crc32(np.array(cut, "<u4").tobytes()))
        for i, text, _ in rows
        for ids in [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]]
        for n, cut in enumerate(ids[k : k + 4096] for k in range(0, len(ids), 4096))
    )
    assert sorted((str(None if a != a else int(a)), b, c, d, e) for a, b, c, d, e, *_ in got.itertuples(index=False)) == expected
    for _, sequence in got.groupby("sequence_id"):
        placed = sequence.sort_values("offset")
        assert placed["offset"].tolist() == [0, *placed["length"].cumsum().tolist()[:-1]]
        assert placed["length"].sum() <= 4096
    assert got["sequence_id"].nunique() <= -(-got["length"].sum() // 4096) + 1


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).count() == 0
