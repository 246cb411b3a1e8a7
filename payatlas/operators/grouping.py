"""Skew-safe "first row" and "leading label" operators.

Both are written as hash/sort aggregations instead of ranking windows: an
aggregation combines rows on the map side before the shuffle, so a hot key
(one fleet account may hold a large share of all rows) sends one partial
row per task instead of all its rows to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: str,
                  columns: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row with the smallest ``order``.

    Null keys form one group, as in SQL GROUP BY.  ``order`` must be unique
    within a key for the result to be deterministic.
    """
    carried = [c for c in columns if c not in keys and c != order]
    first = F.min(F.struct(F.col(order).alias(order), *[F.col(c) for c in carried]))
    out = df.groupBy(*keys).agg(first.alias("_first"))
    return out.select(*keys, F.col(f"_first.{order}").alias(order),
                      *[F.col(f"_first.{c}").alias(c) for c in carried])


def leading_label(df: DataFrame, keys: Sequence[str], label: str, count: str) -> DataFrame:
    """Per key, the label with the largest count; ties go to the smallest label.

    Returns ``keys + [label, count]``.  Written as ``min(struct(-count, label))``
    so it is one aggregation with map-side combining.
    """
    best = F.min(F.struct((-F.col(count)).alias("neg"), F.col(label).alias("label")))
    out = df.groupBy(*keys).agg(best.alias("_best"))
    return out.select(*keys, F.col("_best.label").alias(label),
                      (-F.col("_best.neg")).alias(count))
