"""The weekly ledger refresh from raw CSV exports.

Platforms' exports arrive as ``{branch}_{source}_Transactions.csv``, under the
same name every week, beside orders lists ``{branch}_shopify_orders.csv``.  So
a drop is told by its name and its arrival time together: that pair is its
name in the ledger's tables.  Several files of one name and time are one drop.

The ledger starts from the feeds' existing CSV files.  Drops then follow the
rules of :mod:`payatlas.plans.refresh`; one whose file lacks a column that its
platform needs fails as well.  Files of handled drops are archived; those of
failed and held drops, and the orders lists, stay open.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from payatlas import storage
from payatlas.plans.ledger import LEDGER_COLUMNS, ORDERS_HEADERS, PROFILES, PlatformProfile, file_part
from payatlas.plans.refresh import HISTORY_COLUMNS, RefreshInputs, refresh, typed_history
from payatlas.session import new_run_folder
from payatlas.sources.csv_contents import csv_rows, lacking_headers, require_headers
from payatlas.sources.exports import LEDGER_CSV_HEADERS
from payatlas.sources.ledger_store import LedgerStore
from payatlas.sources.tables import read_table


def drop_name() -> Column:
    """A file's name with its arrival time."""
    arrival = F.col("dropped_at").cast("timestamp_ntz").cast("string")
    return F.concat_ws("@", "file_name", F.translate(arrival, " :", "T-"))


def ledger_text(files: DataFrame) -> DataFrame:
    """Rows of existing ledger files, as the text that the history import takes."""
    whole = require_headers(files.select("file_name", "content"), LEDGER_CSV_HEADERS, "ledger file")
    return csv_rows(whole, LEDGER_CSV_HEADERS).select(
        file_part("file_name", 0).alias("branch"), file_part("file_name", 1).alias("source"),
        *LEDGER_CSV_HEADERS.values())


def inbox_inputs(feeds: DataFrame, ledger_files: DataFrame, inbox: DataFrame) -> RefreshInputs:
    """What a refresh reads, from whole files (file_name, dropped_at, content)."""
    files = inbox.select("file_name", F.col("dropped_at").cast("timestamp_ntz").alias("dropped_at"), "content")
    exports = files.where(F.col("file_name").endswith("_Transactions.csv")).withColumn("file_name", drop_name())
    orders = files.where(F.col("file_name").endswith("_shopify_orders.csv")).select("file_name", "content")

    def of(profile: PlatformProfile) -> DataFrame:
        return exports.where(file_part("file_name", 1) == profile.source)

    def needed(profile: PlatformProfile) -> list[str]:
        return [header for header, column in profile.headers.items() if column in profile.required]

    listed = reduce(DataFrame.unionByName, (lacking_headers(of(p), needed(p)) for p in PROFILES.values()))
    return RefreshInputs(
        feeds, csv_rows(orders, ORDERS_HEADERS), ledger_text(ledger_files),
        {p.source: csv_rows(of(p), p.headers) for p in PROFILES.values()},
        listed.groupBy("file_name").agg(F.min("dropped_at").alias("dropped_at"),
                                        F.max("lacking").alias("unreadable")))


def archive_files(inbox: DataFrame, store: LedgerStore) -> DataFrame:
    """Copy files of handled drops to the ledger's archive; returns those still open.

    Files archived before are not written again, so a stop before or after
    the archive is written loses and repeats nothing.
    """
    spark, path = inbox.sparkSession, store.path("archive")
    named = inbox.withColumn("drop_name", drop_name())
    handled = store.commits().select(F.col("file_name").alias("drop_name"))
    new = named.join(handled, "drop_name", "left_semi")
    if storage.exists(spark, path):
        new = new.join(spark.read.parquet(path).select("drop_name"), "drop_name", "left_anti")
    new.write.mode("append").parquet(path)
    return named.join(handled, "drop_name", "left_anti").drop("drop_name")


def refresh_inbox(feeds: DataFrame, ledger_files: DataFrame, inbox: DataFrame, store: LedgerStore) -> DataFrame:
    """Append the new drops of ``inbox`` to ``store``; returns the files still open."""
    refresh(inbox.sparkSession, inbox_inputs(feeds, ledger_files, inbox), store)
    return archive_files(inbox, store)


# --------------------------------------------------------------------- jobs

def ledger_import_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The existing ledger CSV files as the typed ledger, written by branch and source."""
    store = LedgerStore(spark, new_run_folder(spark, "imported-ledger"))
    store.write_history(typed_history(ledger_text(read_table(spark, folder, "ledger_files"))))
    return store.history().select(*HISTORY_COLUMNS)


def refresh_inbox_files(spark: SparkSession, folder: str) -> DataFrame:
    """The rows that the weekly exports append to the ledger, drop by drop."""
    store = LedgerStore(spark, new_run_folder(spark, "inbox-ledger"))
    refresh_inbox(*(read_table(spark, folder, t) for t in ("feeds", "ledger_files", "inbox_files")), store)
    arrivals = store.commits().select("file_name", "dropped_at")
    return store.appended().join(arrivals, "file_name").select("branch", "source", "dropped_at", *LEDGER_COLUMNS)
