"""The weekly exports as a stream, although every week reuses the same file names.

Spark's file streams know a file by its path and would take next week's export for
one they have seen.  So files first *land* as rows of a table: name, arrival time and
content.  The stream reads that table, where a name and an arrival time together are
a drop, as in :mod:`payatlas.plans.inbox`.

Each micro-batch handles the drops that are new in it and reads no earlier ones.  What
carries over is in the ledger's own small tables: the feeds' marks in the commit log,
and feeds that a failed drop has stopped in the list of open drops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from payatlas import storage
from payatlas.plans.inbox import archive_files, inbox_inputs
from payatlas.plans.refresh import refresh
from payatlas.sources.ledger_store import LedgerStore

LANDED_SCHEMA = "file_name string, dropped_at timestamp_ntz, content string"


def land_files(spark: SparkSession, folder: str, landing: str) -> None:
    """Add the CSV files of ``folder`` to the landing table, unless they landed before.

    A file that was replaced since, so that its time changed, lands again.  All files
    of a drop land in one file of the table and so reach the stream together.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder)
             .select(F.element_at(F.split("path", "/"), -1).alias("file_name"),
                     F.col("modificationTime").cast("timestamp_ntz").alias("dropped_at"),
                     F.col("content").cast("string").alias("content")))
    if storage.exists(spark, landing):
        landed = spark.read.schema(LANDED_SCHEMA).parquet(landing).select("file_name", "dropped_at")
        files = files.join(landed, ["file_name", "dropped_at"], "left_anti")
    files.repartition("file_name", "dropped_at").write.mode("append").parquet(landing)


def landed_files(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """The landing table as a stream, by default all that has landed in each batch."""
    reader = spark.readStream.schema(LANDED_SCHEMA).option("recursiveFileLookup", True)
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(landing)


def refresh_from_landed(files: DataFrame, feeds: DataFrame, ledger_files: DataFrame, orders: DataFrame,
                        store: LedgerStore, checkpoint: str) -> StreamingQuery:
    """Keep ``store`` current as exports land; runs until all of them are handled.

    ``orders`` are the branches' orders lists as whole files.  The result doesn't
    depend on how drops fall into micro-batches, as long as they come in order.
    Files of handled drops are archived beside the ledger; the others stay open.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        exports = batch.where(F.col("file_name").endswith("_Transactions.csv")).persist()
        if not exports.isEmpty():
            lists = orders.select("file_name", "dropped_at", "content")
            refresh(batch.sparkSession, inbox_inputs(feeds, ledger_files, exports.unionByName(lists)), store, only_new=True)
            archive_files(exports, store)
        exports.unpersist()

    return (files.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
