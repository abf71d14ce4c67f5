"""Token ids of whole texts, for tokenizers that never join what white space parts."""

from __future__ import annotations

import json
import os
import sys
from collections.abc import Iterator
from types import ModuleType

import numpy as np

#: Words whose ids one Python worker remembers at least, while they are in use; it never holds more than twice as many.
REMEMBERED = 500_000
#: Plain punctuation, which is encoded apart from the letters before it anyway.
MARKS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: Words of letters that are encoded as one text.
JOINED = 200


class WordIds:
    """Encodes texts word by word and remembers each word's ids.

    For tokenizers that split at white space first, lower-case all letters and
    keep letters and punctuation apart: the ids of a text are then the ids of
    its words in a row.  ``definition`` is the tokenizer's JSON.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        # Where the tokenizer marks the last token of a word, words that are encoded together can be told apart again.
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        if suffix:
            self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.marked = bool(self.ends.any())
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _new_ids(self, letters: list[bytes], others: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Each word with its ids.  Words of letters alone are encoded together, which costs half as much."""
        alone = others if self.marked else letters + others
        chunks = [letters[at : at + JOINED] for at in range(0, len(letters), JOINED)] if self.marked else []
        for chunk, found in zip(chunks, self.tokenizer.encode_batch_fast([b" ".join(c).decode() for c in chunks], add_special_tokens=False), strict=True):
            ids = np.array(found.ids, "<u4")
            ends = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
            if len(ends) == len(chunk):
                raw = ids.tobytes()
                yield from zip(chunk, [raw[a:b] for a, b in zip([0, *ends], ends)], strict=True)
            else:
                alone = alone + chunk
        for word, found in zip(alone, self.tokenizer.encode_batch_fast([w.decode() for w in alone], add_special_tokens=False), strict=True):
            yield word, np.array(found.ids, "<u4").tobytes()

    def _unknown(self, words: set[bytes]) -> set[bytes]:
        """Which of ``words`` are new; those remembered from earlier are known again."""
        again = words & self.older.keys()
        self.known.update(zip(again, map(self.older.__getitem__, again), strict=True))
        return words.difference(self.known)

    def _learn(self, words: set[bytes]) -> None:
        """Add ``words`` to the known ones."""
        known, letters, others, parts = self.known, set(), set(), []
        for word in self._unknown(words):
            stem = word.rstrip(MARKS)
            if not (stem.isalpha() or (not stem.isascii() and stem.decode().lower().isalpha())) or b"<|" in word:
                others.add(word)
                continue
            letters.add(stem)
            if len(stem) < len(word):
                mark = word[len(stem) :]
                others.add(mark)
                parts.append((word, stem, mark))
        letters, others = list(self._unknown(letters)), list(self._unknown(others))
        for at in range(0, max(len(letters), len(others)), 10_000):
            known.update(self._new_ids(letters[at : at + 10_000], others[at : at + 10_000]))
        for word, stem, mark in parts:
            known[word] = known[stem] + known[mark]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Per text its ids as little-endian 32-bit numbers."""
        raw = [t.encode() for t in texts]
        # A special token is spelt in lower case; capitals must not turn into one.
        words = [(r if b"<|" in r else r.lower()).split() for r in raw]
        if len(self.known) > REMEMBERED:
            self.older, self.known = self.known, {}
        if new := set().union(*words).difference(self.known):
            self._learn(new)
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


def word_ids(definition: str) -> WordIds:
    """The encoder of this Python process: workers serve many tasks, and later ones find the words of earlier ones."""
    kept = sys.modules.setdefault("_logtide_word_ids", ModuleType("_logtide_word_ids"))
    if getattr(kept, "definition", None) != definition:
        kept.encoder, kept.definition = WordIds(definition), definition
    return kept.encoder
