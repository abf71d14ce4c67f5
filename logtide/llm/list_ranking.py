"""Places in a linked list whose links are rows of a table."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.operators.tables import stored

#: A list of so many links is ranked at once; longer ones are shortened first.
AT_ONCE = 1 << 16


def steps_to_end(links: DataFrame, at_once: int = AT_ONCE) -> DataFrame:
    """``item`` and ``left``, its number of steps to the end, for lists given as ``item`` and ``next`` (null at the end).

    Each round takes out about a quarter of the items: those that a fixed draw
    picks and whose forerunner it doesn't pick.  The forerunner then leads on
    past them.  A round is one join on unique keys and smaller than the one
    before it.  At most ``at_once`` items are left in the end, whose places the driver counts; then the items taken out
    find theirs from those that came after them, in reverse order.
    """
    links = links.select("item", "next", F.when(F.col("next").isNull(), 0).otherwise(1).cast("long").alias("steps"))
    taken_out: list[DataFrame] = []
    while links.count() > at_once:
        picked = F.xxhash64(F.lit(len(taken_out)), "item") % 2 == 0
        after = links.where(picked).select(F.col("item").alias("after"), F.col("next").alias("after_next"), F.col("steps").alias("after_steps"))
        met = stored(links.where(~picked).join(after, F.col("next") == F.col("after"), "full"), "shorter-list")
        taken_out.append(met.where("item IS NOT NULL AND after IS NOT NULL").select(F.col("after").alias("item"), F.col("after_next").alias("next"), F.col("after_steps").alias("steps")))
        links = met.select(
            F.coalesce("item", "after").alias("item"),
            F.when(F.col("after").isNull(), F.col("next")).otherwise(F.col("after_next")).alias("next"),
            (F.coalesce("steps", F.lit(0)) + F.coalesce("after_steps", F.lit(0))).alias("steps"),
        )
    rest = {r["item"]: (r["next"], r["steps"]) for r in links.collect()}
    before = {following: item for item, (following, _) in rest.items()}
    counted: dict[int, int] = {}
    for item, (following, steps) in rest.items():
        if following is None:
            left = steps
            while item is not None:
                counted[item] = left
                item = before.get(item)
                left += rest[item][1] if item is not None else 0
    kind = links.schema["item"].dataType.simpleString()
    places = links.sparkSession.createDataFrame(pd.DataFrame({"item": list(counted), "left": list(counted.values())}, dtype="int64"), f"item {kind}, left long")
    for gone in reversed(taken_out):
        known = places.select(F.col("item").alias("next"), "left")
        places = stored(places.union(gone.join(known, "next", "left").select("item", F.col("steps") + F.coalesce("left", F.lit(0)))), "list-places")
    return places
