"""Running totals over a table in a given order, however the groups in it are spread."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.operators.tables import stored

#: How two totals are combined, how one is taken out of another, and the same as a column.
ADD = (np.add, np.subtract, lambda a, b: a + b)
XOR = (np.bitwise_xor, np.bitwise_xor, lambda a, b: a.bitwiseXOR(b))


def running(rows: DataFrame, order: list[str], totals: dict[str, str], by: str | None = None, combine: tuple = ADD) -> DataFrame:
    """``rows`` with running totals in the order of ``order``, each row's own value included.

    ``totals`` maps new columns to the whole-number columns that they total.
    With ``by``, the first column of ``order``, totals start anew with each of its
    values, which must not be null.

    Rows are sorted across all partitions, so a group may span many.  Each task
    totals its own rows; what a partition takes over from those before it is
    worked out from one line per partition.  ``rows`` is read more than once
    and should be a stored table.
    """
    accumulate, without, joined = combine
    names, values = list(totals), list(totals.values())

    def own_part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, at, carried, last, first = TaskContext.get().partitionId(), 0, np.zeros(len(names), np.int64), None, True
        for batch in batches:
            if batch.empty:
                continue
            key = batch[by] if by else pd.Series(0, index=batch.index)
            new = (key != key.shift()).to_numpy()
            new[0] = at > 0 and key.iloc[0] != last
            group = np.cumsum(new)
            starts = np.flatnonzero(new)
            summed = np.concatenate([np.zeros((1, len(names)), np.int64), accumulate.accumulate(batch[values].to_numpy(np.int64), axis=0)])
            # Before the first new group, what the batches before this one left still counts.
            before = np.concatenate([without(np.zeros_like(carried), carried)[None] if accumulate is np.add else carried[None], summed[starts]])
            result = without(summed[1:], before[group])
            out = batch.assign(**{n: result[:, i] for i, n in enumerate(names)})
            yield out.assign(_part=part, _at=np.arange(at, at + len(batch)), _open=first & (group == 0))
            first = first and not new.any()
            at, carried, last = at + len(batch), result[-1], key.iloc[-1]

    columns = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema), *(f"`{n}` long" for n in names), "_part int, _at long, _open boolean"])
    own = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(own_part, columns), "running-totals")
    key = F.col(by) if by else F.lit(0)
    ends = own.groupBy("_part").agg(F.min_by(key, "_at").alias("first"), F.max_by(key, "_at").alias("last"), F.max_by("_open", "_at").alias("open"), *[F.max_by(n, "_at").alias(n) for n in names])
    taken_over, carried, last = [], np.zeros(len(names), np.int64), None
    for end in ends.orderBy("_part").collect():
        if end["first"] != last:
            carried = np.zeros(len(names), np.int64)
        taken_over.append((end["_part"], *carried.tolist()))
        total = np.array([end[n] for n in names], np.int64)
        carried, last = accumulate(total, carried) if end["open"] else total, end["last"]
    if not taken_over:
        return own.drop("_part", "_at", "_open")
    # One line for each partition.
    parts = rows.sparkSession.createDataFrame(taken_over, "_part int, " + ", ".join(f"_{i} long" for i in range(len(names))))
    whole = own.join(F.broadcast(parts), "_part")
    return whole.select(*rows.columns, *[F.when(F.col("_open"), joined(F.col(n), F.col(f"_{i}"))).otherwise(F.col(n)).alias(n) for i, n in enumerate(names)])
