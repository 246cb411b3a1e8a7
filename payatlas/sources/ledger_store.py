"""The ledger as Parquet tables with per-drop commits.

Layout under one root folder::

    history/   typed history, partitioned by branch and source
    ledger/    appended rows, partitioned by branch, source and file_name
    side/      late and undated rows of handled drops, same partitioning
    commits/   one row per committed drop (the commit log)
    open_drops/  drops that failed or are held back, as of the last run
    history_marks/  per-feed summary of the history, written last

Plain Parquet has no transactions, so a drop becomes part of the ledger
only when its commit row exists.  Data for a drop is written first (its own
``file_name`` partition, replaced as a whole by a dynamic overwrite), then
the commit rows.  A stop between the two leaves uncommitted partitions that
readers ignore and the next run overwrites, so every drop is appended
exactly once.  One writer per ledger is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import (DateType, DecimalType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

from payatlas import storage

MONEY_T = DecimalType(18, 2)

LEDGER_SCHEMA = StructType([
    StructField("payout_date", DateType()),
    StructField("type", StringType()),
    StructField("description", StringType()),
    StructField("customer_name", StringType()),
    StructField("gross_amount", MONEY_T),
    StructField("fee_amount", MONEY_T),
    StructField("net_amount", MONEY_T),
    StructField("branch", StringType()),
    StructField("source", StringType()),
])

APPENDED_SCHEMA = StructType(LEDGER_SCHEMA.fields + [StructField("file_name", StringType())])

SIDE_SCHEMA = StructType(LEDGER_SCHEMA.fields[:7] + [
    StructField("reason", StringType()),
    StructField("mark", DateType()),
    StructField("branch", StringType()),
    StructField("source", StringType()),
    StructField("file_name", StringType()),
])

HISTORY_MARKS_SCHEMA = StructType([
    StructField("branch", StringType()),
    StructField("source", StringType()),
    StructField("mark", DateType()),
    StructField("dated_rows", LongType()),
])

COMMIT_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("feed", StringType()),
    StructField("branch", StringType()),
    StructField("source", StringType()),
    StructField("dropped_at", TimestampNTZType()),
    StructField("outcome", StringType()),
    StructField("mark_before", DateType()),
    StructField("mark_after", DateType()),
    StructField("rows_appended", LongType()),
    StructField("rows_late", LongType()),
    StructField("rows_undated", LongType()),
    StructField("run_id", StringType()),
])


class LedgerStore:
    """Reads and writes one ledger root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, part: str) -> str:
        return f"{self.root}/{part}"

    # -------------------------------------------------------------- reads

    def _read(self, part: str, schema: StructType) -> DataFrame:
        # Only a part that was never written is empty; any other fault raises.
        if not storage.exists(self.spark, self.path(part)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(part))

    def history(self) -> DataFrame:
        return self._read("history", LEDGER_SCHEMA)

    def commits(self) -> DataFrame:
        return self._read("commits", COMMIT_SCHEMA)

    def appended(self, run_id: str | None = None) -> DataFrame:
        """Committed appended rows (of one run, if given), with file_name."""
        commits = self.commits()
        if run_id is not None:
            commits = commits.where(F.col("run_id") == run_id)
        done = commits.where(F.col("outcome") == "appended").select("file_name").distinct()
        return self._read("ledger", APPENDED_SCHEMA).join(done, "file_name", "left_semi")

    def side_rows(self, run_id: str | None = None) -> DataFrame:
        commits = self.commits()
        if run_id is not None:
            commits = commits.where(F.col("run_id") == run_id)
        return self._read("side", SIDE_SCHEMA).join(
            commits.select("file_name").distinct(), "file_name", "left_semi")

    def current(self) -> DataFrame:
        """History plus every committed appended row, without file_name."""
        cols = [f.name for f in LEDGER_SCHEMA.fields]
        return self.history().select(*cols).unionByName(self.appended().select(*cols))

    # ------------------------------------------------------------- writes

    def write_history(self, typed: DataFrame) -> None:
        """Write the typed history, then its per-feed summary (latest date
        and dated rows), so later refreshes never rescan the history.

        The summary comes last and marks the import as complete: a stop
        before it makes the next refresh import again.
        """
        (typed.select(*[f.name for f in LEDGER_SCHEMA.fields])
         .hint("rebalance", "branch", "source")
         .write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("branch", "source").parquet(self.path("history")))
        (self.history().where(F.col("payout_date").isNotNull()).groupBy("branch", "source")
         .agg(F.max("payout_date").alias("mark"), F.count(F.lit(1)).alias("dated_rows"))
         .coalesce(1).write.mode("overwrite").parquet(self.path("history_marks")))

    def has_history(self) -> bool:
        return storage.exists(self.spark, f"{self.path('history_marks')}/_SUCCESS")

    def history_marks(self) -> DataFrame:
        return self._read("history_marks", HISTORY_MARKS_SCHEMA)

    def ledger_marks(self) -> DataFrame:
        """Per (branch, source): latest payout date and dated rows of the
        whole ledger, from the history summary and the commit log alone."""
        history = self.history_marks()
        appended = self.commits().select(
            "branch", "source", F.col("mark_after").alias("mark"),
            F.col("rows_appended").alias("dated_rows"))
        return (history.unionByName(appended).groupBy("branch", "source")
                .agg(F.max("mark").alias("mark"), F.sum("dated_rows").cast("bigint").alias("dated_rows")))

    def _write_drops(self, part: str, rows: DataFrame, schema: StructType) -> None:
        # Rebalance groups each drop's rows into few files; AQE splits a
        # drop too large for one task instead of sending it to one writer.
        (rows.select(*[f.name for f in schema.fields])
         .hint("rebalance", "branch", "source", "file_name")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("branch", "source", "file_name").parquet(self.path(part)))

    def write_appended(self, rows: DataFrame) -> None:
        self._write_drops("ledger", rows, APPENDED_SCHEMA)

    def write_side(self, rows: DataFrame) -> None:
        self._write_drops("side", rows, SIDE_SCHEMA)

    def commit(self, drops: DataFrame) -> None:
        """Append commit rows; their drops become visible to readers."""
        (drops.select(*[f.name for f in COMMIT_SCHEMA.fields])
         .coalesce(1).write.mode("append").parquet(self.path("commits")))

    def write_open_drops(self, drops: DataFrame, keep_earlier: bool = False) -> None:
        """Replace the list of drops that failed or are held back, or add to it."""
        (drops.select(*[f.name for f in COMMIT_SCHEMA.fields])
         .coalesce(1).write.mode("append" if keep_earlier else "overwrite").parquet(self.path("open_drops")))

    def open_drops(self) -> DataFrame:
        """Drops that failed or are held back and were not handled since."""
        listed = self._read("open_drops", COMMIT_SCHEMA).dropDuplicates(["file_name"])
        return listed.join(self.commits().select("file_name"), "file_name", "left_anti")

    def outcomes(self) -> DataFrame:
        """Every drop handled by any run, and those still open, once each."""
        return self.commits().unionByName(self.open_drops())
