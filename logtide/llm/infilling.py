"""Fill-in-the-middle examples: texts cut in three, with the middle moved to the end."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.common import whole_text
from logtide.session import read_table

#: What stands before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


class CharacterIndex:
    """Turns places counted in bytes of a UTF-8 text into places counted in characters, and back.

    Holds only the characters of more than one byte: where each starts and how
    many bytes beyond one per character lie before it.  A text without any
    has an empty index, and both counts are the same.
    """

    def __init__(self, raw: np.ndarray):
        self.byte = np.flatnonzero(raw >= 0xC0)
        lead = raw[self.byte]
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))])
        self.character = self.byte - self.excess[:-1]

    def to_characters(self, cuts: np.ndarray) -> np.ndarray:
        return cuts - self.excess[np.searchsorted(self.byte, cuts)]

    def to_bytes(self, cuts: np.ndarray) -> np.ndarray:
        return cuts + self.excess[np.searchsorted(self.character, cuts)]


def word_ends(raw: np.ndarray) -> np.ndarray:
    """Where each word ends, in bytes; white space belongs to the word after it, and at the end of the text it is one of its own."""
    space = SPACE[raw]
    return np.append(np.flatnonzero(space[1:] & ~space[:-1]) + 1, len(raw)) if len(raw) else np.zeros(0, int)


def drawn(id_col: str, seed: int) -> list[Column]:
    """Four numbers below 2**32 for each id, the same in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def infilling_examples(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42, percent: int = 50, suffix_first_percent: int = 80, by_words: bool = True, markers: tuple[str, str, str] = MARKERS
) -> DataFrame:
    """Per row: id, ``n`` (units that a cut can fall between), ``form``, ``prefix_chars``, ``middle_chars`` and ``example``.

    ``percent`` of the texts are cut at two places drawn from their ids: between
    words, or between any two characters with ``by_words=False``.  Of these,
    ``suffix_first_percent`` get form ``spm`` (suffix, prefix, middle) and the
    others ``psm`` (prefix, suffix, middle), with a marker before each part.
    The rest stay as they are, in form ``plain``, with null lengths; so do empty
    texts and those that already contain a marker, which could not be restored.

    A null text is an empty one.  Rows with equal ids are cut alike; a null id
    draws as an empty one.  Other columns of ``docs`` are neither read nor
    returned.  Each text is handled whole, as bytes.
    """
    if not all(markers) or len(set(markers)) < 3 or any(m[0] in other[1:] or m != other and other.startswith(m) for m in markers for other in markers):
        raise ValueError("markers must differ, and none may start inside another")
    before_prefix, before_suffix, before_middle = (m.encode() for m in markers)

    def example(text: bytes, first: int, second: int, chance: int, order: int) -> tuple:
        raw = np.frombuffer(text, np.uint8)
        characters = CharacterIndex(raw)
        if by_words:
            ends = np.append(0, word_ends(raw))
            n = len(ends) - 1
        else:
            n = int(characters.to_characters(np.array(len(raw))))
        if not text or chance % 100 >= percent or any(m in text for m in (before_prefix, before_suffix, before_middle)):
            return n, PLAIN, None, None, text
        cuts = np.sort([first % (n + 1), second % (n + 1)])
        a, b = ends[cuts] if by_words else characters.to_bytes(cuts)
        start, end = characters.to_characters(np.array([a, b])).tolist()
        prefix, middle, suffix = before_prefix + text[:a], before_middle + text[a:b], before_suffix + text[b:]
        if order % 100 < suffix_first_percent:
            return n, SUFFIX_FIRST, start, end - start, suffix + prefix + middle
        return n, PREFIX_FIRST, start, end - start, prefix + suffix + middle

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = [example(*row) for row in zip(batch["text"], *(batch[f"draw{i}"] for i in range(4)), strict=True)]
            found = pd.DataFrame(made, columns=["n", "form", "prefix_chars", "middle_chars", "example"], index=batch.index)
            yield pd.concat([batch["id"], found.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})], axis=1)

    kind = docs.schema[id_col].dataType.simpleString()
    own = docs.select(F.col(id_col).alias("id"), whole_text(text_col).cast("binary").alias("text"), *[d.alias(f"draw{i}") for i, d in enumerate(drawn(id_col, seed))])
    made = own.mapInPandas(examples, f"id {kind}, n long, form string, prefix_chars long, middle_chars long, example binary")
    return made.select(F.col("id").alias(id_col), "n", "form", "prefix_chars", "middle_chars", F.col("example").cast("string").alias("example"))


def restored_text(example: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that an example was made from.  Each marker stands in it once, so each part is what lies between two of them."""
    before_prefix, before_suffix, before_middle = markers
    middle = F.substring_index(example, before_middle, -1)
    rest = F.substring_index(example, before_middle, 1)
    prefix_first = F.concat(F.substring_index(F.substring_index(rest, before_suffix, 1), before_prefix, -1), middle, F.substring_index(rest, before_suffix, -1))
    suffix_first = F.concat(F.substring_index(rest, before_prefix, -1), middle, F.substring_index(F.substring_index(rest, before_prefix, 1), before_suffix, -1))
    return F.when(form == PLAIN, example).when(form == PREFIX_FIRST, prefix_first).otherwise(suffix_first)


def infilling_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` as examples, with digests of each example and of the text restored from it."""
    made = infilling_examples(read_table(spark, tables_dir, "documents"))
    restored = restored_text(F.col("example"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("example", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))
