"""Credentials in text: pattern matches, weighed by how many owners hold the same value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.llm.common import whole_text
from logtide.operators.tables import stored
from logtide.session import read_table

#: Kind, pattern, group that holds the value, fewest characters of that group. In the order in which ties at one start are listed.
BASE_KINDS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: A long run that no keyword announces; it counts only with a digit and letters of both cases, and only if few owners have it.
BARE_KIND = ("bare", r"[A-Za-z0-9+/_-]{20,}", 0, 20)
MASK = "[secret]"


def secret_matches(docs: DataFrame, id_col: str, text_col: str, owner_col: str, repo_col: str) -> DataFrame:
    """One row per match of a pattern in a whole text, with its code-point span and the hash of its value."""
    text = F.col("_text")
    own = docs.select(F.col(id_col).alias("_id"), whole_text(text_col).alias("_text"), F.col(owner_col).cast("string").alias("_owner"), F.col(repo_col).cast("string").alias("_repo"))
    kinds = []
    for order, (kind, pattern, group, least) in enumerate((*BASE_KINDS, BARE_KIND)):
        found, values = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
        kinds.append((F.lit(order).alias("order"), F.lit(kind).alias("kind"), F.lit(least).alias("least"), found.alias("found"), values.alias("values"), F.split(text, pattern, -1).alias("gaps")))
    # The text between two matches gives each match its place; a text without matches is split for nothing, so it is left out first.
    parts = [
        own.select("_id", "_owner", "_repo", "_text", F.xxhash64("_text").alias("_h"), *k[:5])
        .where(F.size("found") > 0)
        .select("_id", "_owner", "_repo", "_h", "order", "kind", "least", F.posexplode(F.arrays_zip("found", "values", k[5])).alias("pos", "m"))
        .where("m.found IS NOT NULL")
        for k in kinds
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    value = F.col("m.values")
    rows = rows.select(
        "_id", "_owner", "_repo", "_h", "order", "kind", "pos",
        F.char_length("m.gaps").alias("gap"), F.char_length("m.found").alias("length"), F.xxhash64(value).alias("value"),
        ((F.char_length(value) >= F.col("least")) & ((F.col("kind") != BARE_KIND[0]) | (value.rlike("[0-9]") & value.rlike("[a-z]") & value.rlike("[A-Z]")))).alias("valid"),
    ).dropDuplicates(["_id", "_h", "_owner", "_repo", "order", "pos"])
    before = Window.partitionBy("_id", "_h", "_owner", "_repo", "order").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("length")).over(before)
    return rows.withColumn("end", end).where("valid").select("_id", "_h", "_owner", "_repo", "order", "kind", "value", (F.col("end") - F.col("length")).alias("start"), "end")


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    owner_col: str = "source",
    repo_col: str | None = None,
    max_owners: int = 10,
) -> DataFrame:
    """One row per document that has a secret: ``_id``, ``_h`` (hash of its text), ``_owner``, ``_repo`` and ``spans``.

    ``spans`` is an array of (start, order, kind, end, live, owners,
    repositories), sorted by start and then kind.  Over the whole corpus each
    value's distinct owners and repositories are counted; without ``repo_col``
    each document is a repository of its own.  Repositories of equal name count
    once per owner.  A value held by at most
    ``max_owners`` owners looks ``live``, however many repositories of theirs
    hold it; one held by more is a widely copied example.  In a corpus of few
    owners a quarter of them is enough for an example, but never three or fewer.
    Matches of the base kinds are always returned; long runs that no keyword
    announces are added only where they look live and overlap no base match.
    Rows equal in id, text, owner and repository are one.  A null text has no
    secrets; rows without an owner share one.

    The texts are scanned where they lie; only the matches are shuffled.
    """
    found = stored(secret_matches(docs, id_col, text_col, owner_col, repo_col or id_col), "secret-matches")
    all_owners = docs.select(F.coalesce(F.col(owner_col).cast("string"), F.lit(""))).distinct().count()
    limit = min(max_owners, max(3, all_owners // 4))
    # Counted in steps, so that a value copied a million times is first reduced to its distinct holders.
    owner, repo = (F.coalesce(c, F.lit("")) for c in ("_owner", "_repo"))
    in_repos = found.select("value", owner.alias("owner"), repo.alias("repo")).distinct()
    by_owner = in_repos.groupBy("value", "owner").agg(F.count(F.lit(1)).alias("repos"))
    holders = by_owner.groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("repos").alias("repositories"))
    judged = found.join(holders, "value").withColumn("live", F.col("owners") <= limit).where((F.col("kind") != BARE_KIND[0]) | F.col("live"))
    in_text = Window.partitionBy("_id", "_h", "_owner", "_repo").orderBy("start", "order", "end")
    base = F.col("kind") != BARE_KIND[0]
    past = F.max(F.when(base, F.col("end"))).over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    ahead = F.min(F.when(base, F.col("start"))).over(in_text.rowsBetween(1, Window.unboundedFollowing))
    clear = (F.coalesce(past, F.lit(0)) <= F.col("start")) & (F.coalesce(ahead, F.col("end")) >= F.col("end"))
    return (
        judged.withColumn("clear", base | clear)
        .where("clear")
        .groupBy("_id", "_h", "_owner", "_repo")
        .agg(F.array_sort(F.collect_list(F.struct("start", "order", "kind", "end", "live", "owners", "repositories"))).alias("spans"))
    )


def _with_spans(docs: DataFrame, keep: list[str], id_col: str, text_col: str, owner_col: str, repo_col: str | None) -> DataFrame:
    """Each row's ``keep`` columns as ``_row``, beside its ``_spans``."""
    spans = find_secrets(docs, id_col, text_col, owner_col, repo_col)
    keys = {"_id": F.col(id_col), "_h": F.xxhash64(whole_text(text_col)), "_owner": F.col(owner_col).cast("string"), "_repo": F.col(repo_col or id_col).cast("string")}
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("_row"), *[v.alias(f"_doc{k}") for k, v in keys.items()])
    on = [rows[f"_doc{k}"].eqNullSafe(spans[k]) for k in keys]
    none = F.array().cast(spans.schema["spans"].dataType)
    return rows.join(spans, on, "left").select("_row", F.coalesce("spans", none).alias("_spans"))


def secret_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source", repo_col: str | None = None) -> DataFrame:
    """Per row of ``docs``: counts of each base kind, the digest of the base spans, and all spans as text.

    ``holders`` lists for each span how many owners and repositories hold its
    value; ``n_live`` counts the spans that look live.  A null or empty text
    gives zeros, empty lists and the digest of an empty string.
    """

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(kinds: list[str]) -> Column:
        return F.filter("_spans", lambda s: s["kind"].isin(kinds))

    kinds = [kind for kind, *_ in BASE_KINDS]
    return _with_spans(docs, [id_col], id_col, text_col, owner_col, repo_col).select(
        F.col("_row").getField(id_col).alias(id_col),
        *[F.size(of_kinds([kind])).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(joined(of_kinds(kinds)), 256).alias("base_sha256"),
        joined(F.col("_spans")).alias("spans"),
        F.array_join(F.transform("_spans", lambda s: F.concat_ws(":", s["owners"], s["repositories"])), ",").alias("holders"),
        F.size(F.filter("_spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def mask_live_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source", repo_col: str | None = None) -> DataFrame:
    """``docs`` with each live-looking secret masked; widely copied examples and all other text stay as they are.

    Spans that overlap get one mask.  A null text stays null.
    """
    text = F.col("_row").getField(text_col)

    def masked(done: Column, span: Column) -> Column:
        """``done`` holds the pieces so far and the place up to which the text is used."""
        piece = F.array(F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit(MASK))
        return F.struct(
            F.when(span["start"] >= done["at"], F.concat(done["pieces"], piece)).otherwise(done["pieces"]).alias("pieces"),
            F.greatest(done["at"], span["end"]).alias("at"),
        )

    live = F.filter("_spans", lambda s: s["live"])
    start = F.struct(F.array().cast("array<string>").alias("pieces"), F.lit(0).cast("long").alias("at"))
    whole = F.aggregate(live, start, masked, lambda done: F.concat(F.array_join(done["pieces"], ""), F.substring(text, done["at"] + 1, F.char_length(text))))
    marked = _with_spans(docs, docs.columns, id_col, text_col, owner_col, repo_col)
    same = {c: F.col("_row").getField(c) for c in docs.columns}
    return marked.select(*[F.when(F.size(live) > 0, whole).otherwise(v).alias(c) if c == text_col else v.alias(c) for c, v in same.items()])


def secrets_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every whole text of ``documents``; the source is the owner."""
    return secret_report(read_table(spark, tables_dir, "documents"))
