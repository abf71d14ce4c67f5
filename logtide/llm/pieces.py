"""SentencePiece encoding and decoding with numpy, for byte-pair models."""

from __future__ import annotations

import os
import re
import sys
from collections import defaultdict
from collections.abc import Iterator
from types import ModuleType

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.session import read_table

SPACE = "▁"
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Words whose ids one Python worker remembers; past this it starts anew.
REMEMBERED = 400_000
#: Texts that are encoded or decoded at once.
TEXTS = 500
#: Words of equal length that advance together, and characters that they have at most.
WORDS, CHARACTERS = 20_000, 1 << 19
#: Pairs of pieces that are remembered with whether they fit.
JUDGED = 1 << 21
NONE, UNKNOWN = -1, -2


def find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """``values`` where ``wanted`` is among the sorted ``keys``, else ``NONE``."""
    if not len(keys):
        return np.full(wanted.shape, NONE)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], NONE)


def plain_pieces(lib) -> list[bytes]:
    """The bytes that each piece of a model stands for."""
    texts = [lib.id_to_piece(i) for i in range(lib.get_piece_size())]
    plain = [b"" if lib.is_control(i) else (bytes([int(t[3:5], 16)]) if lib.is_byte(i) else t.replace(SPACE, " ").encode()) for i, t in enumerate(texts)]
    plain[lib.unk_id()] = " ⁇ ".encode()
    return plain


def decoded(plain: list[bytes], ids: np.ndarray) -> str:
    """The text of these ids, without the space put before it when it was encoded."""
    return b"".join(map(plain.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


class PieceModel:
    """What encoding and decoding need of a model: pieces, merge ranks and how each piece is put together."""

    def __init__(self, model: bytes):
        import sentencepiece

        lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(lib.get_piece_size())
        self.text = [lib.id_to_piece(i) for i in ids]
        self.bytes_ = {int(self.text[i][3:5], 16): i for i in ids if lib.is_byte(i)}
        control = {i for i in ids if lib.is_control(i) or lib.is_unknown(i)}
        normal = [i for i in ids if i not in control and not lib.is_byte(i)]
        if any(re.search(f"[^{SPACE}]{SPACE}|\n", self.text[i]) for i in normal):
            raise ValueError("pieces that reach over the start of a word are not supported")
        self.score = np.array([lib.get_score(i) for i in ids])
        self.unknown = lib.unk_id()
        self.plain = plain_pieces(lib)
        self._learn_merges(normal)
        self.longest = max(len(self.text[i]) for i in normal)
        codes = [np.array([ord(c) for c in self.text[i]], np.uint64) for i in self.made]
        keys = np.array([np.add.reduce((c + np.uint64(1)) * BASE ** np.arange(len(c) - 1, -1, -1, dtype=np.uint64)) for c in codes], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(self.made)[order]
        self.judged, self.fits = np.full(JUDGED, NONE), np.zeros(JUDGED, bool)

    def _learn_merges(self, normal: list[int]) -> None:
        """Find which two pieces each piece is merged from; a piece that no merge reaches is never used."""
        number = {self.text[i]: i for i in normal}
        self.joined = {}
        splits = defaultdict(list)
        for t, i in number.items():
            for k in range(1, len(t)):
                a, b = number.get(t[:k]), number.get(t[k:])
                if a is not None and b is not None:
                    self.joined[a, b] = i
                    splits[i].append((a, b))
        self.parts: dict[int, tuple[int, int] | None] = {}
        for t, i in sorted(number.items(), key=lambda x: len(x[0])):
            if len(t) == 1:
                self.parts[i] = None
            elif own := next((p for p in splits[i] if p[0] in self.parts and p[1] in self.parts and self.stay_apart(*p, but=i)), None):
                self.parts[i] = own
        self.made = sorted(self.parts)

    def _edge(self, piece: int, side: int) -> list[tuple[int, float]]:
        """The pieces that stood at one edge of ``piece`` while it was merged, each with the score of the merge that took it up."""
        found, taken = [], -np.inf
        while True:
            found.append((piece, taken))
            if self.parts[piece] is None:
                return found
            taken, piece = self.score[piece], self.parts[piece][side]

    def stay_apart(self, a: int, b: int, but: int = NONE) -> bool:
        """Whether text ``a`` followed by text ``b`` is encoded as these two pieces (``but``: apart from a last merge into it).

        Merges go by score and, among equals, from the left.  The two pieces
        are broken up if some piece at the end of ``a`` and some at the start
        of ``b`` join before both have been taken up on their own sides.
        """
        for x, x_taken in self._edge(a, 1):
            for y, y_taken in self._edge(b, 0):
                both = self.joined.get((x, y))
                if both is not None and (x, y, both) != (a, b, but) and self.score[both] > x_taken and self.score[both] >= y_taken:
                    return False
        return True

    def fit(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Which of ``piece`` may follow ``before``; judged pairs are remembered."""
        size = len(self.text)
        pairs, place = np.unique(before.astype(np.int64) * size + piece, return_inverse=True)
        # Each pair has one slot in a table of fixed size, which a later pair may take over.
        slot = (pairs * 2_654_435_761 >> 8) % JUDGED
        fits = self.fits[slot]
        for i in np.flatnonzero(self.judged[slot] != pairs).tolist():
            fits[i] = self.stay_apart(*divmod(int(pairs[i]), size))
        self.judged[slot], self.fits[slot] = pairs, fits
        return fits[place]

    def segment(self, words: list[str]) -> list[list[int]]:
        """Ids of words of equal length, all advanced one character at a time.

        ``last`` holds for each word and end position the piece that ends the
        encoding of the text up to there: the one known piece that fits the
        piece before it.  Read backwards, these are the pieces of the word.
        """
        n, length = len(words), len(words[0])
        codes = np.array([np.frombuffer(w.encode("utf-32-le"), "<u4") for w in words]).astype(np.uint64)
        prefix = np.zeros((n, length + 1), np.uint64)
        for i in range(length):
            prefix[:, i + 1] = prefix[:, i] * BASE + codes[:, i] + np.uint64(1)
        last, size = np.full((n, length + 1), NONE), np.zeros((n, length + 1), int)
        for end in range(1, length + 1):
            for k in range(1, min(end, self.longest) + 1):
                start = end - k
                piece = find(self.keys, self.ids, prefix[:, end] - prefix[:, start] * BASE ** np.uint64(k))
                if k == 1:
                    piece = np.where(piece == NONE, UNKNOWN, piece)
                before = last[:, start]
                fits = (piece != NONE) & ((start == 0) | (before != NONE))
                check = np.flatnonzero(fits & (piece >= 0) & (before >= 0)) if start else []
                if len(check):
                    fits[check] = self.fit(before[check], piece[check])
                last[fits, end], size[fits, end] = piece[fits], k
        result: list[list[int]] = [[] for _ in words]
        at, rows = np.full(n, length), np.arange(n)
        while len(rows):
            for r, p, e in zip(rows.tolist(), last[rows, at[rows]].tolist(), at[rows].tolist(), strict=True):
                result[r] += [p] if p >= 0 else [self.bytes_.get(b, self.unknown) for b in reversed(words[r][e - 1].encode())]
            at[rows] -= size[rows, at[rows]]
            rows = rows[at[rows] > 0]
        return [r[::-1] for r in result]


class PieceEncoder:
    """Encodes whole texts word by word and remembers each word's ids."""

    def __init__(self, model: bytes):
        self.model = PieceModel(model)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Per text its ids; an empty text has none."""
        # Merges never reach over the start of a word or a line break.
        words = [re.findall(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n", SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        equal = defaultdict(list)
        for w in set().union(*words) - self.known.keys():
            equal[len(w)].append(w)
        for length, same in equal.items():
            step = max(1, min(WORDS, CHARACTERS // length))
            for at in range(0, len(same), step):
                for word, ids in zip(same[at : at + step], self.model.segment(same[at : at + step]), strict=True):
                    self.known[word] = np.array(ids, np.int32).tobytes()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, w)), np.int32) for w in words]

    def decode(self, ids: np.ndarray) -> str:
        return decoded(self.model.plain, ids)


def piece_encoder(model: bytes) -> PieceEncoder:
    """The encoder of this Python process: workers serve many tasks, and later ones find the words of earlier ones."""
    kept = sys.modules.setdefault("_logtide_pieces", ModuleType("_logtide_pieces"))
    if getattr(kept, "model", None) != model:
        kept.encoder, kept.model = PieceEncoder(model), model
    return kept.encoder


def in_parts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The same rows in parts of at most ``TEXTS``, so that few results wait in memory at a time."""
    for batch in batches:
        for at in range(0, len(batch) or 1, TEXTS):
            yield batch.iloc[at : at + TEXTS]


def encode_pieces(docs: DataFrame, model_file: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with the ids of each whole text in ``ids_col`` (null for a null text), as the model's own library gives them."""
    with open(model_file, "rb") as file:
        model = file.read()

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = piece_encoder(model)
        for texts in in_parts(batches):
            ids = encoder.encode(texts.fillna("").tolist())
            yield pd.Series([None if text is None else x for text, x in zip(texts, ids, strict=True)], dtype=object)

    return docs.withColumn(ids_col, encode(text_col))


def decode_pieces(rows: DataFrame, model_file: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``rows`` with the text of ``ids_col`` in ``text_col`` (null for null)."""
    with open(model_file, "rb") as file:
        model = file.read()

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import sentencepiece

        # The merges, which take most of an encoder's memory, are not needed here.
        plain = plain_pieces(sentencepiece.SentencePieceProcessor(model_proto=model))
        for ids in in_parts(batches):
            yield pd.Series([None if x is None else decoded(plain, x) for x in ids], dtype=object)

    return rows.withColumn(text_col, decode(ids_col))


def pieces_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` as ids, and whether decoding them gives the text back."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ids = encode_pieces(read_table(spark, tables_dir, "documents").select("doc_id", "text"), model_file)
    back = decode_pieces(ids, model_file, text_col="decoded")
    return back.select("doc_id", F.coalesce(F.size("ids"), F.lit(0)).cast("long").alias("n_ids"), "ids", F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"))
