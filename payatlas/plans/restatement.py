"""Rebuilding the ledger from the exports: the newest one decides each payout date.

The refresh only appends after a feed's mark, so rows that come late, or in drops that
were held, are lost to it.  Exports hold whole days, which allows a second way: for
each feed and date take the last drop that covers it, and history where none does.

A restated ledger is a new version beside the old one.  Readers take the newest
complete version, so they keep the previous one until the new one is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from payatlas import storage
from payatlas.plans import ledger as ledger_sql
from payatlas.plans.ledger import normalize_feeds, payout_tables
from payatlas.plans.refresh import HISTORY_COLUMNS, IMPORT_LEDGER_HISTORY_SQL, tabled_drops, typed_history
from payatlas.session import new_run_folder
from payatlas.sources.tables import read_table

DAY = ["branch", "source", "payout_date"]


def deciding_drops(rows: DataFrame, drops: DataFrame) -> DataFrame:
    """``branch, source, payout_date, file_name``: the last drop that covers each date.

    ``rows`` are audited normalized rows, ``drops`` has each ``file_name``'s arrival.
    A drop with an unreadable date covers nothing, as it may lack rows of any date; one
    with an unreadable amount doesn't cover that amount's date.
    """
    days = rows.groupBy("file_name", *DAY).agg(F.max("bad_date").alias("bad_date"), F.max("bad_amount").alias("bad_amount"))
    unreadable = days.where("bad_date").select("file_name").distinct()
    covered = (days.where(F.col("payout_date").isNotNull() & ~F.col("bad_amount"))
               .join(unreadable, "file_name", "left_anti").join(drops.select("file_name", "dropped_at"), "file_name"))
    return (covered.groupBy(*DAY).agg(F.max(F.struct("dropped_at", "file_name")).alias("last"))
            .select(*DAY, "last.file_name"))


def restated(ledger: DataFrame, rows: DataFrame, drops: DataFrame) -> DataFrame:
    """The ledger with each date's rows from its deciding drop, where it has one."""
    decided = deciding_drops(rows, drops)
    exported = rows.join(decided, [*DAY, "file_name"], "left_semi").select(*HISTORY_COLUMNS, "file_name")
    kept = ledger.join(decided, DAY, "left_anti")
    return kept.select(*HISTORY_COLUMNS, F.lit(None).cast("string").alias("file_name")).unionByName(exported)


def _versions(spark: SparkSession, root: str) -> list[str]:
    return [e.name for e in storage.entries(spark, root) if e.is_folder]


def write_version(ledger: DataFrame, root: str) -> None:
    """Write ``ledger`` as the newest version under ``root``, by branch and source."""
    number = max(map(int, _versions(ledger.sparkSession, root)), default=0) + 1
    (ledger.hint("rebalance", "branch", "source").write.option("partitionOverwriteMode", "static")
     .partitionBy("branch", "source").parquet(f"{root}/{number:08d}"))


def read_version(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version under ``root``."""
    whole = [v for v in _versions(spark, root) if storage.exists(spark, f"{root}/{v}/_SUCCESS")]
    if not whole:
        raise FileNotFoundError(f"{root} holds no complete ledger")
    # The columns' types are given: a branch may look like a number.
    path = f"{root}/{max(whole)}"
    schema = "payout_date date, type string, description string, customer_name string, gross_amount decimal(18,2), " \
             "fee_amount decimal(18,2), net_amount decimal(18,2), file_name string, branch string, source string"
    return spark.read.schema(schema).parquet(path).select(*HISTORY_COLUMNS, "file_name")


def restate_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger as the newest exports tell it, with each row's drop; null is history."""
    history = typed_history(read_table(spark, folder, "ledger_history"))
    rows = normalize_feeds(spark, folder, audit=True)
    root = new_run_folder(spark, "restated-ledger")
    write_version(restated(history, rows, tabled_drops(payout_tables(spark, folder))), root)
    return read_version(spark, root)


RESTATE_LEDGER_SQL = f"""
WITH rows AS ({ledger_sql.AUDITED_FEED_ROWS_SQL}),
drops AS (
  SELECT file_name, min(dropped_at) AS dropped_at FROM (
    SELECT file_name, dropped_at FROM ebay_payouts UNION ALL
    SELECT file_name, dropped_at FROM shopify_payouts UNION ALL
    SELECT file_name, dropped_at FROM paypal_payouts) GROUP BY file_name),
covered AS (
  SELECT r.branch, r.source, r.payout_date, r.file_name, min(d.dropped_at) AS dropped_at
  FROM rows r JOIN drops d ON d.file_name = r.file_name
  WHERE r.payout_date IS NOT NULL AND r.file_name NOT IN (SELECT file_name FROM rows WHERE bad_date)
  GROUP BY ALL HAVING NOT bool_or(r.bad_amount)),
decided AS (
  SELECT * FROM covered
  QUALIFY row_number() OVER (PARTITION BY branch, source, payout_date ORDER BY dropped_at DESC, file_name DESC) = 1),
history AS ({IMPORT_LEDGER_HISTORY_SQL})
SELECT h.*, CAST(NULL AS VARCHAR) AS file_name FROM history h
WHERE NOT EXISTS (SELECT 1 FROM decided d WHERE d.branch = h.branch AND d.source = h.source AND d.payout_date = h.payout_date)
UNION ALL
SELECT r.branch, r.source, r.payout_date, r.type, r.description, r.customer_name, r.gross_amount, r.fee_amount,
       r.net_amount, r.file_name
FROM rows r JOIN decided d ON d.file_name = r.file_name AND d.payout_date = r.payout_date
"""
