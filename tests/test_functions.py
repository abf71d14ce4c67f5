"""Column rules on small hand-made values, including odd ones."""

from pyspark.sql import functions as F

from logtide.functions import (
    course_id_from_url,
    decode_utf8,
    millis_to_day,
    millis_to_second,
    referer_host,
    strict_int,
    strip_control,
    time_to_compact,
    time_to_millis,
    tokenize,
)


def _one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_tokenize_edge_spaces(spark):
    got = _one_column(spark, ["a  b", " a", "a b  ", "", "   ", "Lum LUM\tx it's"], tokenize)
    assert got == [["a", "", "b"], ["", "a"], ["a", "b"], [""], [], ["Lum", "LUM\tx", "it's"]]


def test_course_id_from_url(spark):
    urls = ["class/146.html", "/class/146.html", "classic/7.html", "class/007.html", "class/-3.html", "class/0.html",
            "CLASS/112.html", "class/146.html?ref=x", "class/146", "class/x.html", "class/1.2.html",
            "class/99999999999.html", "class/", "class"]
    got = _one_column(spark, urls, course_id_from_url)
    assert got == [146, 0, 7, 7, -3, 0, 0, 146, None, None, None, None, None, None]


def test_referer_host(spark):
    refs = ["http://h/web?q=x", "http://h:80/x", "a/b/c", "https://h/", "http://h?q=1", "-", "https://H.example//x//y"]
    assert _one_column(spark, refs, referer_host) == ["h", "h:80", "b", "", "", "", "H.example"]


def test_times(spark):
    assert _one_column(spark, ["2018-03-12 21:09:01"], time_to_compact) == ["20180312210901"]
    assert _one_column(spark, ["2018-03-12 21:09:01", "2024-3-5 7:00:00", "2024-03-05 25:00:00", "2024-02-30 01:00:00"], time_to_millis) == [
        1520888941000, None, None, None]
    assert _one_column(spark, [1522246957868], millis_to_second, "bigint") == ["20180328142237"]
    assert _one_column(spark, [1522246957868], lambda c: millis_to_second(c, "Asia/Shanghai"), "bigint") == ["20180328222237"]
    assert _one_column(spark, [1522246957868, 9_000_000_000_000_000_000], millis_to_day, "bigint") == ["20180328", "2852006160724"]


def test_strict_int(spark):
    assert _one_column(spark, ["007", "+5", "-3", " 41", "4o", "", "99999999999", None], strict_int) == [7, 5, -3, None, None, None, None, None]


def test_decode_and_trim(spark):
    df = spark.createDataFrame([(bytearray(b"\x00 hi\tthere\r\n"),), (bytearray(b"ab\xffc"),), (None,)], "b binary")
    got = [r[0] for r in df.select(strip_control(decode_utf8("b"))).collect()]
    assert got == ["hi\tthere", "ab�c", None]
