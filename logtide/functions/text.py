"""Text decoding, trimming and splitting with the jobs' exact edge rules."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters U+0000 to U+0020: what a JVM ``String.trim`` removes at both ends.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(binary) -> Column:
    """Bytes to text as UTF-8; each invalid byte sequence becomes U+FFFD."""
    return F.make_valid_utf8(_col(binary).cast("string"))


def strip_control(text) -> Column:
    """Remove leading and trailing characters U+0000 to U+0020; inner ones stay."""
    return F.trim(_col(text), F.lit(CONTROL_AND_SPACE))


def split_keep_inner(text, separator: str) -> Column:
    """Split on a literal separator, keeping leading and inner empty pieces.

    Trailing empty pieces are dropped, as a JVM ``String.split`` does:
    ``""`` gives ``[""]``, a text of only separators gives ``[]``.
    """
    c = _col(text)
    sep = re.escape(separator)
    stripped = F.rtrim(c, F.lit(separator)) if len(separator) == 1 else F.regexp_replace(c, f"(?:{sep})+\\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, sep, -1))
    )


def tokenize(text) -> Column:
    """Words of a line: split on single U+0020 spaces.

    An empty line is one empty word; trailing spaces are ignored; leading and
    doubled spaces give empty words.  Tabs, punctuation and case stay inside words.
    """
    return split_keep_inner(text, " ")


def delimited_field(text, separator: str, index: int) -> Column:
    """Zero-based field ``index`` of ``text`` split on ``separator``; null when absent."""
    return F.get(split_keep_inner(text, separator), index)
