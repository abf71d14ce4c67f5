"""Column expressions: every per-row rule of the jobs, as built-in Spark functions.

All of them stay inside whole-stage code generation; none calls Python per row.
"""

from logtide.functions.numbers import null_safe_add, strict_int, strict_long
from logtide.functions.text import (
    decode_utf8,
    delimited_field,
    split_keep_inner,
    strip_control,
    tokenize,
)
from logtide.functions.times import (
    compact_from_text,
    local_to_epoch_millis,
    millis_to_day,
    millis_to_second,
    parse_event_time,
    time_to_compact,
    time_to_millis,
)
from logtide.functions.clicks import course_id_from_url, referer_host

__all__ = [
    "compact_from_text",
    "course_id_from_url",
    "decode_utf8",
    "delimited_field",
    "local_to_epoch_millis",
    "millis_to_day",
    "millis_to_second",
    "null_safe_add",
    "parse_event_time",
    "referer_host",
    "split_keep_inner",
    "strict_int",
    "strict_long",
    "strip_control",
    "time_to_compact",
    "time_to_millis",
    "tokenize",
]
