"""Evaluate a projection once per row, whatever filters follow it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, passthrough=()) -> DataFrame:
    """Return ``df`` with its columns computed as one unit per row.

    A filter on a derived column is normally pushed below the projection that
    derives it, with the column's expression substituted in; for a parse whose
    stages each reference the one before several times, that copies the parse
    many times into the filter.  Passing the row through a one-element
    generator keeps later filters above it, so each expression runs once.
    Columns in ``passthrough`` (input columns such as a record key) stay
    outside the generator, so a partitioning on them is kept.
    """
    kept = list(passthrough)
    derived = [F.col(c) for c in df.columns if c not in kept]
    return df.select(*kept, F.inline(F.array(F.struct(*derived))))
