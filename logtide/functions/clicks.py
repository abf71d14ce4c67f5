"""Rules that read a click: the course a request names and the referring host."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtide.functions.numbers import strict_int
from logtide.functions.text import split_keep_inner


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def course_id_from_url(url, prefix: str = "class") -> Column:
    """Course number named by a request URL, as ``INT``.

    A URL that does not start with ``prefix`` (case-sensitive, no leading
    slash) names no course: 0.  Otherwise the second ``/``-separated segment,
    cut before its last dot, must be an optionally signed 32-bit decimal
    (``class/007.html`` is 7); if it is not, the result is null, which marks
    the URL malformed.
    """
    u = _col(url)
    segment = F.get(F.split(u, "/", -1), 1)
    stem = F.regexp_extract(segment, r"^(.*)\.[^.]*\z", 1)
    has_dot = segment.contains(".")
    number = F.when(has_dot, strict_int(stem))
    return F.when(u.isNull(), F.lit(None).cast("int")).when(u.startswith(prefix), number).otherwise(F.lit(0))


def referer_host(referer) -> Column:
    """Referring host by the slash rule: ``""`` when there is none.

    Every ``//`` becomes ``/``, trailing slashes go, and the text is split on
    ``/``; with more than two parts the host is the second.  Port, case and any
    query text stay (``http://h:80/x`` gives ``h:80``; ``https://h/`` gives ``""``).
    """
    r = F.regexp_replace(F.replace(_col(referer), F.lit("//"), F.lit("/")), r"/+\z", "")
    parts = split_keep_inner(r, "/")
    return F.when(F.size(parts) > 2, F.get(parts, 1)).otherwise(F.lit(""))


def percent_decoded(text) -> Column:
    """Form-encoded text: ``+`` is a space, ``%`` with two hex digits one byte of UTF-8.

    Text with any other ``%``, or whose bytes are not valid UTF-8, is returned as it is.
    """
    raw = _col(text)
    parts = F.split(F.replace(raw, F.lit("+"), F.lit(" ")), "%", -1)
    coded = F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), lambda p: F.concat(F.substring(p, 1, 2), F.hex(F.substring(p, 3, 1 << 30))))
    decoded = F.unhex(F.concat(F.hex(F.get(parts, 0)), F.array_join(coded, ""))).cast("string")
    return F.when(~raw.rlike("%(?![0-9A-Fa-f]{2})") & F.is_valid_utf8(decoded), decoded).otherwise(raw)


def search_term(referer, names=("query", "wd", "q")) -> Column:
    """What the referring page was searched for: the first query parameter that has one of ``names``, decoded.

    The query is what follows the first ``?``, without a ``#`` part.  Names
    are compared exactly; ``""`` when there is no such parameter or it has no value.
    """
    address = F.substring_index(_col(referer), "#", 1)
    query = F.when(address.contains("?"), F.substring(address, F.locate("?", address) + 1, F.lit(1 << 30)))
    named = F.filter(F.split(query, "&", -1), lambda p: F.substring_index(p, "=", 1).isin(*names))
    first = F.get(named, 0)
    value = F.when(first.contains("="), F.substring(first, F.locate("=", first) + 1, F.lit(1 << 30)))
    return F.coalesce(percent_decoded(value), F.lit(""))
