"""Structured Streaming over an inbox of export drops.

An *inbox* is a folder with one sub-folder per platform (named after its
table: ``ebay_payouts``, ``shopify_payouts``, ``paypal_payouts``); each drop
is one file.  Drops may be Parquet files carrying ``file_name`` and
``dropped_at`` columns, or the platforms' CSV exports, where the columns
are found by header name and the drop's name and arrival time come from
the file itself.

The stream watches file *paths* (the ``binaryFile`` source without its
content column), so exports with unknown extra columns never break a
stream schema; each micro-batch reads its files by header inside
``foreachBatch``.  Spark's checkpoint records which files were seen; the
sink's own commit rows record which drops were written, so a micro-batch
replayed after a stop writes each drop exactly once.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from payatlas import storage
from payatlas.plans.ledger import NORMALIZED_COLUMNS, PROFILES, normalize_tables
from payatlas.plans.refresh import RefreshInputs, refresh
from payatlas.sources.exports import read_export_csv
from payatlas.sources.ledger_store import APPENDED_SCHEMA, LedgerStore


# New files in a micro-batch; their names go to Spark's driver.
MAX_FILES = 1_000

# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


@dataclass(frozen=True)
class Inbox:
    """A folder of drops, one sub-folder per platform table."""

    root: str
    fmt: str = "parquet"
    archive_root: str | None = None

    def folder(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def read(self, spark: SparkSession, table: str, paths: Iterable[str] | None = None) -> DataFrame:
        """Raw rows of one platform's drops (all drops, or only ``paths``)."""
        target = list(paths) if paths is not None else [self.folder(table)]
        if self.fmt == "parquet":
            return spark.read.option("basePath", self.folder(table)).parquet(*target)
        profile = next(p for p in PROFILES.values() if p.table == table)
        return read_export_csv(spark, target, profile)

    def archive(self, spark: SparkSession, drop_names: Iterable[str]) -> None:
        """Move committed drops out of the inbox."""
        if not self.archive_root:
            return
        names = set(drop_names)
        for profile in PROFILES.values():
            target = f"{self.archive_root.rstrip('/')}/{profile.table}"
            storage.make_folder(spark, target)
            for entry in storage.entries(spark, self.folder(profile.table)):
                if entry.name.removeprefix("file_name=") in names or entry.name.rpartition(".")[0] in names:
                    if not storage.move(spark, entry.path, f"{target}/{entry.name}"):
                        raise RuntimeError(f"could not archive {entry.path}: the name is taken")


def path_stream(spark: SparkSession, inbox: Inbox, max_files: int = MAX_FILES) -> DataFrame:
    """A stream of the paths of new files anywhere in the inbox."""
    return (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", True)
              .option("pathGlobFilter", "*.parquet" if inbox.fmt == "parquet" else "*.csv")
            .option("maxFilesPerTrigger", max_files).load(inbox.root).select("path"))


def _table_of(path: str, inbox: Inbox) -> str | None:
    for profile in PROFILES.values():
        if f"/{profile.table}/" in path:
            return profile.table
    return None


def _new_paths(batch: DataFrame, inbox: Inbox) -> dict[str, list[str]]:
    # One row per new file: file metadata, not data, goes to the driver.
    by_table: dict[str, list[str]] = {}
    for row in batch.collect():
        table = _table_of(row["path"], inbox)
        if table:
            by_table.setdefault(table, []).append(row["path"])
    return by_table


class NormalizedSink:
    """Normalized rows partitioned by drop, with one commit row per drop."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def committed(self) -> DataFrame:
        path = f"{self.root}/commits"
        if not storage.exists(self.spark, path):
            return self.spark.createDataFrame([], "file_name string, batch_id long")
        return self.spark.read.parquet(path)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        fresh = rows.join(self.committed().select("file_name"), "file_name", "left_anti")
        fresh = fresh.persist()
        (fresh.hint("rebalance", "file_name").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("file_name").parquet(f"{self.root}/rows"))
        (fresh.select("file_name").distinct().withColumn("batch_id", F.lit(batch_id))
         .coalesce(1).write.mode("append").parquet(f"{self.root}/commits"))
        fresh.unpersist()

    def rows(self) -> DataFrame:
        path = f"{self.root}/rows"
        done = self.committed().select("file_name").distinct()
        if not storage.exists(self.spark, path):
            return self.spark.createDataFrame([], APPENDED_SCHEMA).select(*NORMALIZED_COLUMNS)
        return self.spark.read.parquet(path).join(done, "file_name", "left_semi") \
            .select(*NORMALIZED_COLUMNS)


def normalize_stream(spark: SparkSession, inbox: Inbox, feeds: DataFrame, orders: DataFrame,
                     sink: NormalizedSink, checkpoint: str,
                     max_files: int = MAX_FILES) -> StreamingQuery:
    """Normalize drops as they arrive; runs until the inbox is drained."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        tables = _new_paths(batch, inbox)
        if not tables:
            return
        payouts = {profile.source: inbox.read(spark, profile.table, tables[profile.table])
                   for profile in PROFILES.values() if profile.table in tables}
        sink.write(normalize_tables(feeds, orders, payouts), batch_id)

    return (path_stream(spark, inbox, max_files).writeStream.foreachBatch(handle)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def refresh_stream(spark: SparkSession, inbox: Inbox, feeds: DataFrame, orders: DataFrame,
                   history: DataFrame, store: LedgerStore, checkpoint: str,
                   max_files: int = MAX_FILES) -> StreamingQuery:
    """Keep ``store`` current as drops arrive, by the batch refresh rules.

    Each micro-batch reads its new drops alone, takes marks and stopped feeds from
    the store, then archives the drops it committed.  The result after all drops
    have arrived equals one batch refresh, whatever the grouping into batches.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        # A batch repeated after a stop may find its handled drops archived.
        there = {table: [path for path in paths if storage.exists(spark, path)]
                 for table, paths in _new_paths(batch, inbox).items()}
        payouts = {profile.source: inbox.read(spark, profile.table, there[profile.table])
                   for profile in PROFILES.values() if there.get(profile.table)}
        if not payouts:
            return
        refresh(spark, RefreshInputs(feeds, orders, history, payouts), store, only_new=True)
        names = reduce(DataFrame.unionByName, (rows.select("file_name") for rows in payouts.values())).distinct()
        inbox.archive(spark, [r["file_name"] for r in names.join(store.commits(), "file_name", "left_semi").collect()])

    return (path_stream(spark, inbox, max_files).writeStream.foreachBatch(handle)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())

