"""Binding a DataFrame to a record type by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the record's columns by name, in the record's order and types.

    Fails with the names of any missing columns; extra columns are dropped.
    Values that do not fit a narrower type are cast by Spark's rules (under
    ANSI mode a bad value fails the query, so validate text first).
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
