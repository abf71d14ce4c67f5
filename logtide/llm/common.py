"""What the text operators share: white space, ASCII case, a split by id."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The six ASCII white-space characters, as a regular expression and as a plain string.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
WHITE_SPACE_CHARS = " \t\n\x0b\x0c\r"


def whole_text(text_col: str) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text_col), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_by_crc(id_col: str, parts: int, part: int) -> Column:
    """True where crc32 of the id as text leaves remainder ``part``; false for a null id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == part, F.lit(False))
