"""Balanced shards by longest-processing-time scheduling.

Documents with equal texts must stay together.  Groups of them are taken from
the largest down, and each goes to the shard that holds least so far, which a
heap keeps at hand.

Only groups too large to be a detail (more than 1/``DETAIL`` of a shard) are
scheduled one by one; there are at most ``DETAIL`` per shard.  The others are
first gathered into ``BUNDLES`` bundles by the hash of their text.  So the
scheduler's list, which the driver handles, has the same size for any corpus.

Null texts count as empty.  A group larger than a shard's fair part makes its
shard larger than the others.  Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from heapq import heapify, heapreplace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payatlas.llm.common import documents, number_within

SHARDS = 8
DETAIL = 1_000
BUNDLES = 65_536


def schedule(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """A shard for each unit, the largest unit first to the least loaded."""
    loads = [(0, shard) for shard in range(shards)]
    heapify(loads)
    chosen = {}
    for unit, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, chosen[unit] = loads[0]
        heapreplace(loads, (load + size, chosen[unit]))
    return chosen


def assign_shards(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``rows`` (with columns ``group`` long and ``size`` long) with a ``shard``."""
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    large = F.col("size") * shards * DETAIL > total
    bundle = F.pmod("group", F.lit(BUNDLES))
    # Bundles and single groups share one list: the latter are told by `alone`.
    units = (groups.withColumn("alone", large)
             .groupBy("alone", F.when(large, F.col("group")).otherwise(bundle).alias("unit"))
             .agg(F.sum("size").alias("size")).collect())
    chosen = schedule({(u["alone"], u["unit"]): u["size"] for u in units}, shards)

    def table(alone: bool, key: str) -> DataFrame:
        found = [(unit, shard) for (own, unit), shard in chosen.items() if own == alone]
        return F.broadcast(rows.sparkSession.createDataFrame(found, f"{key} long, {key}_shard int"))

    return (rows.withColumn("bundle", bundle)
            .join(table(True, "group"), "group", "left").join(table(False, "bundle"), "bundle", "left")
            .withColumn("shard", F.coalesce("group_shard", "bundle_shard"))
            .drop("bundle", "group_shard", "bundle_shard"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard for every document and its place there, shards of equal bytes."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group"))
    return number_within(assign_shards(rows), "shard", ["doc_id"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
