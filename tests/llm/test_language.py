"""Language identification: held-out accuracy over the stored documents, and odd rows."""

from pyspark.sql import functions as F

from logtide.llm.language import PIECE, identify_language, languages_from_tables, trigram_counts
from logtide.session import read_table


def test_held_out_accuracy(spark, data_root):
    import os

    tables = os.path.join(data_root, "sf0.01")
    got = languages_from_tables(spark, tables).join(read_table(spark, tables, "documents"), "doc_id")
    right, n, kept = got.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*"), F.avg((~F.col("rejected")).cast("int"))).first()
    assert n > 200 and right > 0.98 and kept > 0.99


def test_unlearned_languages_and_long_junk_are_rejected(spark, data_root):
    import base64
    import os
    import random

    docs = read_table(spark, os.path.join(data_root, "sf0.01"), "documents").select("doc_id", "text", "lang")
    # Texts made up for this test; the second is random characters.
    polish = "Wczoraj wieczorem poszliśmy nad rzekę, żeby zobaczyć, jak słońce chowa się za wzgórzami. Było już chłodno, więc wróciliśmy do domu i zrobiliśmy herbatę. "
    junk = base64.b64encode(random.Random(1).randbytes(2250)).decode()
    finnish = "Eilen illalla kävelimme joen rantaan katsomaan, kuinka aurinko laskee kukkuloiden taakse. Oli jo viileää, joten palasimme kotiin ja keitimme teetä. "
    odd = spark.createDataFrame([(-1, polish, None), (-2, junk, None), (-3, finnish, None)], docs.schema)
    got = {r["doc_id"]: r for r in identify_language(docs.unionByName(odd), F.col("doc_id") >= 0).where("doc_id < 0").collect()}
    assert all(got[i]["rejected"] for i in (-1, -2, -3)), got


def test_odd_rows(spark):
    rows = [(i, "the cat and the dog are here", "en", "s") for i in range(9)] + [(20 + i, "le chat et le chien sont là", "fr", "s") for i in range(9)]
    rows += [(50, None, "en", None), (51, "", None, "s"), (52, "123 !?", None, "s"), (53, "LE CHIEN EST LÀ!!", None, "s"), (54, "the dog " * 100000, "xx", "s"), (None, "the cat", "en", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    got = {r["doc_id"]: r for r in identify_language(docs, F.coalesce(F.col("doc_id") < 50, F.lit(False))).collect()}
    assert len(got) == len(rows)
    assert [got[i]["lang_pred"] for i in (50, 51, 52, 53, 54, None)] == ["und", "und", "und", "fr", "en", "en"]
    assert got[50]["rejected"] and got[50]["score"] == 0 and not got[54]["rejected"] and 0 < got[54]["score"] <= 1


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [r["lang_pred"] for r in identify_language(docs, F.lit(True)).collect()] == ["und"]
    assert identify_language(docs.limit(0), F.lit(True)).count() == 0


def test_long_texts_are_counted_whole():
    text = "ab cdé! " * (PIECE // 4)
    assert trigram_counts(text).sum() == len(" ab cdé".encode()) * (PIECE // 4) - 1
