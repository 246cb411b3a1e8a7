"""Keeping the ledger current: import history, find marks, append drops.

A *feed* is one (branch, platform) pair; its *mark* is the latest payout
date already in its ledger.  Drops (export files) of a feed are handled in
order of arrival (``dropped_at``, then ``file_name``):

* a drop **fails** when any row has date text that does not parse, or a row
  dated after the mark in force (any dated row when there is no mark) has
  an unreadable net, or an unreadable gross on a non-fee row.  The failed
  drop and every later drop of its feed are **held**: nothing is appended
  and they stay in the inbox;
* otherwise every row dated strictly after the mark is appended (repeats
  included), and the mark moves to the latest appended date.  Rows on or
  before the mark are *late*; rows without a date are *undated*; both go
  to a side table instead of being lost.

Because the mark only moves forward to a drop's latest date, the mark in
force for drop ``k`` is the running maximum of the history mark and the
latest dates of drops before ``k``.  The whole sequential rule therefore
becomes a window over one summary row per drop; rows themselves are only
scanned, joined to their drop's summary and written.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from payatlas import storage
from payatlas.functions.dates import iso_date
from payatlas.functions.money import parse_decimal, parse_money
from payatlas.plans import ledger as ledger_sql
from payatlas.plans.ledger import (LEDGER_COLUMNS, listed_feeds, normalize_all_feeds,
                                   normalize_tables, payout_tables, with_feed)
from payatlas.session import checkpoint_root, new_run_folder
from payatlas.sources.ledger_store import LedgerStore
from payatlas.sources.tables import (input_fingerprint, read_table, require_columns,
                                     table_path)

HISTORY_COLUMNS = ["branch", "source", "payout_date", "type", "description",
                   "customer_name", "gross_amount", "fee_amount", "net_amount"]
REFRESH_INPUTS = ["feeds", "ledger_history", "ebay_payouts", "shopify_payouts",
                  "paypal_payouts", "shopify_orders"]


# ------------------------------------------------------------------ history

def history_rows(raw: DataFrame) -> DataFrame:
    """Ledger history text with the parsed date alongside."""
    require_columns(raw, HISTORY_COLUMNS, "ledger_history")
    return raw.select(*HISTORY_COLUMNS).withColumn("date", iso_date(F.col("payout_date")))


def typed_history(raw: DataFrame) -> DataFrame:
    """Dated history rows, typed; money read as exact cents."""
    rows = history_rows(raw).where(F.col("date").isNotNull())
    return rows.select(
        "branch", "source", F.col("date").alias("payout_date"), "type", "description",
        "customer_name",
        *[parse_decimal(F.col(c)).alias(c) for c in ("gross_amount", "fee_amount", "net_amount")])


def rejected_history(raw: DataFrame) -> DataFrame:
    """History rows dropped on import, with the reason."""
    rows = history_rows(raw).where(F.col("date").isNull())
    reason = F.when(F.col("payout_date").isNull(), F.lit("undated")).otherwise(F.lit("bad_date"))
    return rows.select("branch", "source", F.col("payout_date").alias("payout_text"), "type",
                       "description", "customer_name", reason.alias("reason"))


def feed_marks(feeds: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per listed feed: latest payout date in ``ledger`` and its dated rows."""
    per_feed = ledger.where(F.col("payout_date").isNotNull()).groupBy("branch", "source").agg(
        F.max("payout_date").alias("mark"), F.count(F.lit(1)).alias("dated_rows"))
    return (listed_feeds(feeds).join(per_feed, ["branch", "source"], "left")
            .select("feed", "branch", "source", "mark",
                    F.coalesce("dated_rows", F.lit(0).cast("bigint")).alias("dated_rows")))


# ------------------------------------------------------------------ refresh

def tabled_drops(payouts: dict[str, DataFrame]) -> DataFrame:
    """Every drop that has rows, with its arrival time."""
    parts = [df.select("file_name", "dropped_at") for df in payouts.values()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy("file_name").agg(F.min("dropped_at").alias("dropped_at"),
                                          F.lit(False).alias("unreadable"))


def drop_list(drops: DataFrame, feeds: DataFrame) -> DataFrame:
    """The ``drops`` of listed feeds, with their feed."""
    return (with_feed(drops)
            .join(listed_feeds(feeds), ["branch", "source"], "inner")
            .select("file_name", "feed", "branch", "source", "dropped_at", "unreadable"))


def drop_dates(rows: DataFrame) -> DataFrame:
    """Rows per drop and payout date, with the drop's unreadable values.

    One pass over the normalized rows; everything the refresh decides per
    drop (marks, failures, row counts by outcome) follows from this small
    table, so the rows themselves are only read again to be written.
    """
    return rows.groupBy("file_name", "payout_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("bad_date")).alias("bad_dates"),
        F.max(F.col("bad_amount")).alias("bad_amount"))


def plan_drops(drops: DataFrame, dates: DataFrame, marks: DataFrame) -> DataFrame:
    """One row per drop: outcome, the marks before and after it, row counts.

    ``dates`` is :func:`drop_dates` of the normalized rows; ``marks`` has
    one starting ``mark`` per (branch, source), and whether a drop that failed
    before has ``stopped`` the feed.
    """
    stats = dates.groupBy("file_name").agg(
        F.max("payout_date").alias("max_date"),
        F.sum("bad_dates").alias("bad_dates"),
        F.max(F.when(F.col("bad_amount"), F.col("payout_date"))).alias("max_bad_amount_date"))
    plan = (drops.join(stats, "file_name", "left")
            .join(marks.select("branch", "source", F.col("mark").alias("start_mark"), "stopped"),
                  ["branch", "source"], "left"))
    feed = Window.partitionBy("branch", "source")
    ordered = feed.orderBy("dropped_at", "file_name")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    plan = plan.withColumns({
        "seq": F.row_number().over(ordered),
        "running_mark": F.greatest(F.col("start_mark"), F.max("max_date").over(before)),
    })
    fails = F.col("unreadable") | (F.coalesce(F.col("bad_dates"), F.lit(0)) > 0) | (
        F.col("max_bad_amount_date").isNotNull()
        & (F.col("running_mark").isNull() | (F.col("max_bad_amount_date") > F.col("running_mark"))))
    plan = plan.withColumn("fails", fails)
    first_fail = F.min(F.when(F.col("fails"), F.col("seq"))).over(feed)
    plan = plan.withColumn("first_fail", F.when(F.col("stopped"), 0).otherwise(first_fail))
    at_fail = F.max(F.when(F.col("seq") == F.col("first_fail"), F.col("running_mark"))).over(feed)
    plan = plan.withColumn("mark_at_fail", F.when(F.col("stopped"), F.col("start_mark")).otherwise(at_fail))
    held = F.col("first_fail").isNotNull() & (F.col("seq") > F.col("first_fail"))
    failed = F.col("first_fail").isNotNull() & (F.col("seq") == F.col("first_fail"))
    mark_before = F.when(held, F.col("mark_at_fail")).otherwise(F.col("running_mark"))
    plan = plan.withColumn("mark_before", mark_before)
    appends = F.col("max_date").isNotNull() & (
        F.col("mark_before").isNull() | (F.col("max_date") > F.col("mark_before")))
    outcome = (F.when(failed, F.lit("failed")).when(held, F.lit("held"))
               .when(appends, F.lit("appended")).otherwise(F.lit("nothing new")))
    plan = plan.withColumn("outcome", outcome)
    mark_after = F.when(F.col("outcome").isin("failed", "held"), F.col("mark_before")) \
        .otherwise(F.greatest(F.col("mark_before"), F.col("max_date")))
    plan = plan.select("file_name", "feed", "branch", "source", "dropped_at", "outcome",
                       "mark_before", mark_after.alias("mark_after"))

    kind = (F.when(F.col("payout_date").isNull(), F.lit("undated"))
            .when(F.col("mark_before").isNull() | (F.col("payout_date") > F.col("mark_before")),
                  F.lit("appended")).otherwise(F.lit("late")))
    counted = (dates.join(plan.select("file_name", "mark_before"), "file_name")
               .groupBy("file_name").agg(
                   *[F.sum(F.when(kind == k, F.col("n")).otherwise(F.lit(0))).cast("bigint")
                     .alias(f"rows_{k}") for k in ("appended", "late", "undated")]))
    zero = F.lit(0).cast("bigint")
    return plan.join(counted, "file_name", "left").withColumns(
        {c: F.when(F.col("outcome").isin("failed", "held"), zero)
         .otherwise(F.coalesce(F.col(c), zero))
         for c in ("rows_appended", "rows_late", "rows_undated")})


def classify_rows(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Normalized rows of handled drops with ``row_outcome`` and ``mark``.

    Rows of failed and held drops are left out.
    """
    handled = plan.where(~F.col("outcome").isin("failed", "held")).select(
        "file_name", F.col("mark_before").alias("mark"))
    out = rows.join(handled, "file_name", "inner")
    row_outcome = (F.when(F.col("payout_date").isNull(), F.lit("undated"))
                   .when(F.col("mark").isNull() | (F.col("payout_date") > F.col("mark")),
                         F.lit("appended"))
                   .otherwise(F.lit("late")))
    return out.withColumn("row_outcome", row_outcome)


def feed_status(feeds: DataFrame, marks: DataFrame, plan: DataFrame) -> DataFrame:
    """One status row per listed feed after a refresh."""
    per_feed = plan.groupBy("feed").agg(
        F.count(F.lit(1)).alias("drops"),
        F.count_if(F.col("outcome").isin("failed", "held")).alias("failed_drops"),
        F.count_if(F.col("outcome") == "failed").alias("failed"),
        F.max(F.when(~F.col("outcome").isin("failed", "held"), F.col("mark_after")))
        .alias("handled_mark"),
        *[F.sum(c).alias(c) for c in ("rows_appended", "rows_late", "rows_undated")])
    out = (listed_feeds(feeds)
           .join(marks.select("feed", F.col("mark").alias("mark_before"), "dated_rows"),
                 "feed", "left")
           .join(per_feed, "feed", "left"))
    zero = F.lit(0).cast("bigint")
    counts = {c: F.coalesce(F.col(c), zero) for c in
              ("drops", "failed_drops", "rows_appended", "rows_late", "rows_undated")}
    out = out.withColumns(counts)
    status = (F.when(F.col("drops") == 0, F.lit("missing input"))
              .when(F.coalesce(F.col("failed"), zero) > 0, F.lit("error"))
              .when(F.col("rows_appended") > 0, F.lit("updated"))
              .when(F.coalesce(F.col("dated_rows"), zero) > 0, F.lit("no new rows"))
              .otherwise(F.lit("no data")))
    mark_after = F.greatest(F.col("mark_before"), F.col("handled_mark"))
    return out.select("feed", "branch", "source", status.alias("status"), "mark_before",
                      mark_after.alias("mark_after"), "drops", "failed_drops",
                      "rows_appended", "rows_late", "rows_undated")


@dataclass(frozen=True)
class RefreshRun:
    store: LedgerStore
    run_id: str

    @property
    def plan_path(self) -> str:
        return self.store.path(f"runs/{self.run_id}/drops")


@dataclass(frozen=True)
class RefreshInputs:
    """What one refresh reads: listed feeds, orders, history text, export rows.

    ``drops`` (file_name, dropped_at, unreadable) lists the drops where rows
    alone can't tell: those without rows, and those that can't be read.
    """

    feeds: DataFrame
    orders: DataFrame
    history: DataFrame
    payouts: dict[str, DataFrame]
    drops: DataFrame | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "RefreshInputs":
        return cls(read_table(spark, folder, "feeds"), read_table(spark, folder, "shopify_orders"),
                   read_table(spark, folder, "ledger_history"), payout_tables(spark, folder))


def archive_drops(payouts: dict[str, DataFrame], store: LedgerStore, run_id: str) -> None:
    """Copy the export rows of drops that a run handled to the ledger's archive.

    Each drop is a folder of its own, so archiving it again changes nothing.
    """
    handled = store.commits().where(F.col("run_id") == run_id).select("file_name").distinct()
    for source, rows in payouts.items():
        (rows.join(handled, "file_name", "left_semi").hint("rebalance", "file_name")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("file_name").parquet(store.path(f"archive/{source}")))


def refresh(spark: SparkSession, inputs: RefreshInputs, store: LedgerStore, only_new: bool = False) -> RefreshRun:
    """Append every new drop of ``inputs`` to ``store``; see the module docstring.

    History is imported when the store has none.  Drops already committed
    are skipped, so a rerun appends nothing more.

    ``inputs`` are all drops of the inbox or, with ``only_new``, just those that
    arrived since the last refresh.  Drops left open before then stay open, and
    a feed with a failed one among them stays stopped.
    """
    run_id = uuid.uuid4().hex[:12]
    if not store.has_history():
        store.write_history(typed_history(inputs.history))
    committed = store.commits().select("file_name")
    plan_path = store.path(f"runs/{run_id}/drops")
    # Marks come from the history summary and the commit log, one row per
    # feed or drop; they are fixed in a table of their own before this run
    # writes anything.
    per_feed = store.ledger_marks()
    stopped = store.open_drops().where(F.lit(only_new) & (F.col("outcome") == "failed"))
    listed = tabled_drops(inputs.payouts) if inputs.drops is None else inputs.drops
    # Repeating a run that was stopped gives its failed drops anew.
    stopped = (stopped.join(listed.select("file_name"), "file_name", "left_anti")
               .select("branch", "source").distinct().withColumn("stopped", F.lit(True)))
    marks = (listed_feeds(inputs.feeds).join(per_feed, ["branch", "source"], "left")
             .join(stopped, ["branch", "source"], "left").select(
                 "feed", "branch", "source", "mark", F.coalesce("stopped", F.lit(False)).alias("stopped"),
                 F.coalesce("dated_rows", F.lit(0).cast("bigint")).alias("dated_rows")))
    marks.write.mode("overwrite").parquet(plan_path + "_marks")
    marks = spark.read.parquet(plan_path + "_marks")

    drops = drop_list(listed, inputs.feeds).join(committed, "file_name", "left_anti")
    rows = normalize_tables(inputs.feeds, inputs.orders, inputs.payouts, audit=True).join(
        committed, "file_name", "left_anti")
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)

    plan_drops(drops, drop_dates(rows), marks).write.mode("overwrite").parquet(plan_path)
    full_plan = spark.read.parquet(plan_path)
    classified = classify_rows(rows, full_plan)

    store.write_appended(classified.where(F.col("row_outcome") == "appended"))
    store.write_side(classified.where(F.col("row_outcome") != "appended")
                     .withColumn("reason", F.col("row_outcome")))
    store.commit(full_plan.where(~F.col("outcome").isin("failed", "held"))
                 .withColumn("run_id", F.lit(run_id)))
    store.write_open_drops(full_plan.where(F.col("outcome").isin("failed", "held"))
                           .withColumn("run_id", F.lit(run_id)), keep_earlier=only_new)
    rows.unpersist()
    return RefreshRun(store, run_id)


def ledger_status(feeds: DataFrame, store: LedgerStore) -> DataFrame:
    """The status of every listed feed, from all runs on ``store`` together."""
    marks = listed_feeds(feeds).join(store.history_marks(), ["branch", "source"], "left")
    return feed_status(feeds, marks, store.outcomes())


def shared_refresh(spark: SparkSession, folder: str) -> LedgerStore:
    """The ledger kept for ``folder``'s inputs, refreshed with its drops.

    A mark next to the ledger says that all drops were handled.  A refresh
    that was stopped before it goes on where it stopped, and all reports come
    from the commit log, so they don't tell one run from several.
    """
    key = input_fingerprint([table_path(folder, t) for t in REFRESH_INPUTS], spark)
    store = LedgerStore(spark, f"{checkpoint_root(spark)}/payatlas/shared/ledger-{key}")
    marker = store.path("_refreshed")
    if not storage.exists(spark, f"{marker}/_SUCCESS"):
        inputs = RefreshInputs.from_folder(spark, folder)
        run = refresh(spark, inputs, store)
        archive_drops(inputs.payouts, store, run.run_id)
        spark.createDataFrame([(run.run_id,)], "value string").coalesce(1) \
            .write.mode("overwrite").text(marker)
    return store


# --------------------------------------------------------------------- jobs

def import_ledger_history(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ledger history, written as a table partitioned by branch and source."""
    store = LedgerStore(spark, new_run_folder(spark, "history"))
    store.write_history(typed_history(read_table(spark, folder, "ledger_history")))
    return store.history().select(*HISTORY_COLUMNS)


def history_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """History rows dropped on import because their date is missing or invalid."""
    return rejected_history(read_table(spark, folder, "ledger_history"))


def ledger_high_water_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Each listed feed's mark in the ledger history."""
    typed = typed_history(read_table(spark, folder, "ledger_history"))
    return feed_marks(read_table(spark, folder, "feeds"), typed)


def refresh_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The rows the refresh appends, drop by drop."""
    return shared_refresh(spark, folder).appended().select(
        "branch", "source", "file_name", *LEDGER_COLUMNS)


def late_payout_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of handled drops that the refresh does not append, with the reason."""
    return shared_refresh(spark, folder).side_rows().select(
        "branch", "source", "file_name", *LEDGER_COLUMNS, "reason", "mark")


def feed_refresh_status(spark: SparkSession, folder: str) -> DataFrame:
    """The refresh outcome of every listed feed."""
    return ledger_status(read_table(spark, folder, "feeds"), shared_refresh(spark, folder))


def drop_refresh_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per drop of a listed feed: what the refresh did and how the mark moved."""
    return shared_refresh(spark, folder).outcomes().select(
        "file_name", "feed", "dropped_at", "outcome", "mark_before", "mark_after",
        "rows_appended", "rows_late", "rows_undated")


def current_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Dated history plus every appended row."""
    return shared_refresh(spark, folder).current().select(*HISTORY_COLUMNS)


def payout_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current ledger rows per feed and transaction type."""
    return (current_ledger(spark, folder).groupBy("branch", "source", "type")
            .agg(F.count(F.lit(1)).alias("rows")))


def ledger_repeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows that occur more than once."""
    return (current_ledger(spark, folder).groupBy(*HISTORY_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2))


def distinct_customers_per_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customer names and rows of each feed's current ledger."""
    return (current_ledger(spark, folder).groupBy("branch", "source")
            .agg(F.countDistinct("customer_name").alias("customers"),
                 F.count(F.lit(1)).alias("rows")))


def ledger_feed_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Date span, rows and active days of each feed's current ledger."""
    return (current_ledger(spark, folder).groupBy("branch", "source")
            .agg(F.min("payout_date").alias("first_date"), F.max("payout_date").alias("last_date"),
                 F.count(F.lit(1)).alias("rows"), F.countDistinct("payout_date").alias("days")))


def feed_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Gross, fee and net per feed and payout month of the current ledger.

    The reconciliation view of the ledger: what each platform paid out per
    branch and month, with the row counts by transaction type.
    """
    ledger = current_ledger(spark, folder)
    month = F.trunc("payout_date", "month").alias("month")
    return (ledger.groupBy("branch", "source", month).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("type") == "Purchase").alias("purchases"),
        F.count_if(F.col("type") == "Refund").alias("refunds"),
        F.count_if(F.col("type") == "Fee").alias("fees"),
        F.sum("gross_amount").alias("gross_amount"),
        F.sum("fee_amount").alias("fee_amount"),
        F.sum("net_amount").alias("net_amount")))


def missing_ledger_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Exported transactions that the ledger lacks after a refresh.

    Drops overlap, so a transaction was exported as often as the drop that
    holds it most often says.  Money missing from the ledger shows here: rows
    cut off by the feed's mark, and those of failed and held drops.
    """
    exported = (normalize_all_feeds(spark, folder).where(F.col("payout_date").isNotNull())
                .groupBy("file_name", *HISTORY_COLUMNS).agg(F.count("*").alias("n"))
                .groupBy(*HISTORY_COLUMNS).agg(F.max("n").alias("exported"), F.lit(0).cast("bigint").alias("kept")))
    kept = (current_ledger(spark, folder).groupBy(*HISTORY_COLUMNS)
            .agg(F.lit(0).cast("bigint").alias("exported"), F.count("*").alias("kept")))
    # Grouping, unlike a join, takes nulls as equal.
    both = exported.unionByName(kept).groupBy(*HISTORY_COLUMNS).agg(
        F.max("exported").alias("exported"), F.max("kept").alias("in_ledger"))
    return (both.where(F.col("exported") > F.col("in_ledger"))
            .withColumn("missing", F.col("exported") - F.col("in_ledger")))


def reconcile_shopify_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Each Shopify order's total beside what the ledger shows as paid out.

    ``outstanding`` is positive for orders not (fully) paid out and negative
    for those paid out more than once.
    """
    orders = (read_table(spark, folder, "shopify_orders")
              .where(F.col("name").isNotNull() & F.col("total").isNotNull())
              .groupBy(ledger_sql.file_part("file_name", 0).alias("branch"), "name")
              .agg(F.max(parse_money(F.col("total"))).alias("order_total")))
    amount = lambda kind: F.sum(F.when(F.col("type") == kind, F.col("gross_amount")))
    paid = (current_ledger(spark, folder).where(F.col("source") == "Shopify")
            .groupBy("branch", F.col("description").alias("name"))
            .agg(amount("Purchase").alias("paid"), amount("Refund").alias("refunded"),
                 F.sum("fee_amount").alias("fees")))
    sums = {c: F.coalesce(F.col(c), F.lit(0)).cast("decimal(28,2)") for c in ("paid", "refunded", "fees")}
    return (orders.join(paid, ["branch", "name"], "left").withColumns(sums)
            .withColumn("outstanding", (F.col("order_total") - F.col("paid")).cast("decimal(28,2)")))


# Header row of an exported ledger file, in column order.
CSV_HEADERS = ["Payout Date", "Type", "Description", "Customer Name", "Gross Amount",
               "Fee Amount", "Net Amount"]


def write_ledger_csv(ledger: DataFrame, out_dir: str, tasks: int | None = None) -> None:
    """One CSV per feed, ``{branch}_{source}_Transactions.csv``, oldest first.

    Rows are cut into ranges of feed and date, and days into ranges of their rows, so
    a large feed is sorted and written by many tasks (``tasks`` of them, if given).
    A feed's parts are then joined in order, byte by byte.
    """
    spark, staged = ledger.sparkSession, f"{out_dir}/_staged"
    line = F.to_csv(F.struct(*LEDGER_COLUMNS), {
        "escape": '"', "dateFormat": "yyyy-MM-dd", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
    rows = ledger.select(F.concat_ws("_", "branch", "source").alias("feed"), "payout_date", line.alias("value"))
    order = ["feed", "payout_date", F.xxhash64("value")]
    ranged = rows.repartitionByRange(tasks, *order) if tasks else rows.repartitionByRange(*order)
    ranged.sortWithinPartitions("feed", "payout_date").drop("payout_date").write.partitionBy("feed").text(staged)
    for feed in storage.entries(spark, staged):
        if feed.name.startswith("feed="):
            parts = [e.path for e in storage.entries(spark, feed.path) if e.name.startswith("part-")]
            storage.join_files(spark, ",".join(CSV_HEADERS) + "\n", parts, f"{out_dir}/{feed.name[5:]}_Transactions.csv")


def export_ledger_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write each feed's current ledger as CSV; return the rows written."""
    ledger = current_ledger(spark, folder)
    out_dir = new_run_folder(spark, "ledger-csv")
    write_ledger_csv(ledger, out_dir)
    return ledger.select(F.concat_ws("_", "branch", "source").alias("feed"), *LEDGER_COLUMNS)


# ------------------------------------------------------- reference SQL
# DuckDB statements over the input tables that state what some of the jobs
# above return; the tests compare them.

HISTORY_REJECTED_ROWS_SQL = """
SELECT branch, source, payout_date AS payout_text, type, description, customer_name,
       CASE WHEN payout_date IS NULL THEN 'undated' ELSE 'bad_date' END AS reason
FROM ledger_history
WHERE payout_date IS NULL
   OR NOT regexp_full_match(payout_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
   OR try_strptime(payout_date, '%Y-%m-%d') IS NULL
"""

LEDGER_HIGH_WATER_MARKS_SQL = """
WITH dated AS (
  SELECT branch, source, CAST(try_strptime(payout_date, '%Y-%m-%d') AS DATE) AS d
  FROM ledger_history
  WHERE regexp_full_match(payout_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
SELECT f.feed, f.branch, f.source, max(d.d) AS mark, count(d.d) AS dated_rows
FROM feeds f LEFT JOIN dated d ON d.branch = f.branch AND d.source = f.source
GROUP BY ALL
"""

# The refresh stated drop by drop: a recursive walk over each feed's drops
# in arrival order, carrying the mark and whether a failure stopped the feed.
_FAILS_SQL = ("(s.bad_dates > 0 OR (s.max_bad_amount_date IS NOT NULL "
              "AND (w.mark IS NULL OR s.max_bad_amount_date > w.mark)))")
_APPENDS_SQL = "(s.max_date IS NOT NULL AND (w.mark IS NULL OR s.max_date > w.mark))"

_REFRESH_WALK_SQL = f"""
WITH RECURSIVE
rows AS ({ledger_sql.AUDITED_FEED_ROWS_SQL}),
all_drops AS (
  SELECT file_name, split_part(file_name, '_', 1) AS branch, split_part(file_name, '_', 2) AS source,
         min(dropped_at) AS dropped_at
  FROM (SELECT file_name, dropped_at FROM ebay_payouts UNION ALL
        SELECT file_name, dropped_at FROM shopify_payouts UNION ALL
        SELECT file_name, dropped_at FROM paypal_payouts)
  GROUP BY file_name),
drops AS (
  SELECT d.*, row_number() OVER (PARTITION BY d.branch, d.source ORDER BY d.dropped_at, d.file_name) AS seq
  FROM all_drops d
  WHERE EXISTS (SELECT 1 FROM feeds f WHERE f.branch = d.branch AND f.source = d.source)),
stats AS (
  SELECT file_name, max(payout_date) AS max_date, count(*) FILTER (WHERE bad_date) AS bad_dates,
         max(payout_date) FILTER (WHERE bad_amount) AS max_bad_amount_date
  FROM rows GROUP BY file_name),
steps AS (
  SELECT d.*, s.max_date, coalesce(s.bad_dates, 0) AS bad_dates, s.max_bad_amount_date
  FROM drops d LEFT JOIN stats s ON s.file_name = d.file_name),
start AS (
  SELECT f.branch, f.source, max(CAST(try_strptime(h.payout_date, '%Y-%m-%d') AS DATE)) AS mark
  FROM feeds f LEFT JOIN ledger_history h
    ON h.branch = f.branch AND h.source = f.source
   AND regexp_full_match(h.payout_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  GROUP BY f.branch, f.source),
walk AS (
  SELECT branch, source, 0 AS seq, mark, false AS stopped, CAST(NULL AS VARCHAR) AS file_name,
         CAST(NULL AS TIMESTAMP) AS dropped_at, CAST(NULL AS DATE) AS mark_before,
         CAST(NULL AS VARCHAR) AS outcome
  FROM start
  UNION ALL
  SELECT s.branch, s.source, s.seq,
         CASE WHEN w.stopped OR {_FAILS_SQL} THEN w.mark WHEN {_APPENDS_SQL} THEN s.max_date
              ELSE w.mark END,
         w.stopped OR {_FAILS_SQL},
         s.file_name, s.dropped_at, w.mark,
         CASE WHEN w.stopped THEN 'held' WHEN {_FAILS_SQL} THEN 'failed'
              WHEN {_APPENDS_SQL} THEN 'appended' ELSE 'nothing new' END
  FROM walk w JOIN steps s ON s.branch = w.branch AND s.source = w.source AND s.seq = w.seq + 1),
handled AS (
  SELECT r.*, w.mark_before AS mark,
         CASE WHEN r.payout_date IS NULL THEN 'undated'
              WHEN w.mark_before IS NULL OR r.payout_date > w.mark_before THEN 'appended'
              ELSE 'late' END AS row_outcome
  FROM rows r JOIN walk w ON w.file_name = r.file_name
  WHERE w.outcome NOT IN ('failed', 'held'))
"""

REFRESH_LEDGER_SQL = _REFRESH_WALK_SQL + """
SELECT branch, source, file_name, payout_date, type, description, customer_name,
       gross_amount, fee_amount, net_amount
FROM handled WHERE row_outcome = 'appended'
"""

LATE_PAYOUT_ROWS_SQL = _REFRESH_WALK_SQL + """
SELECT branch, source, file_name, payout_date, type, description, customer_name,
       gross_amount, fee_amount, net_amount, row_outcome AS reason, mark
FROM handled WHERE row_outcome <> 'appended'
"""

DROP_REFRESH_OUTCOMES_SQL = _REFRESH_WALK_SQL + """
SELECT w.file_name, w.branch || '_' || w.source AS feed, w.dropped_at, w.outcome,
       w.mark_before, w.mark AS mark_after,
       count(h.file_name) FILTER (WHERE h.row_outcome = 'appended') AS rows_appended,
       count(h.file_name) FILTER (WHERE h.row_outcome = 'late') AS rows_late,
       count(h.file_name) FILTER (WHERE h.row_outcome = 'undated') AS rows_undated
FROM walk w LEFT JOIN handled h ON h.file_name = w.file_name
WHERE w.seq > 0
GROUP BY ALL
"""

IMPORT_LEDGER_HISTORY_SQL = """
SELECT branch, source, CAST(try_strptime(payout_date, '%Y-%m-%d') AS DATE) AS payout_date, type,
       description, customer_name, try_cast(gross_amount AS DECIMAL(18,2)) AS gross_amount,
       try_cast(fee_amount AS DECIMAL(18,2)) AS fee_amount,
       try_cast(net_amount AS DECIMAL(18,2)) AS net_amount
FROM ledger_history
WHERE regexp_full_match(payout_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(payout_date, '%Y-%m-%d') IS NOT NULL
"""

_CURRENT_SQL = f"""
current_ledger AS (
  ({IMPORT_LEDGER_HISTORY_SQL})
  UNION ALL
  SELECT branch, source, payout_date, type, description, customer_name, gross_amount, fee_amount,
         net_amount
  FROM handled WHERE row_outcome = 'appended')
"""

CURRENT_LEDGER_SQL = _REFRESH_WALK_SQL + "," + _CURRENT_SQL + "SELECT * FROM current_ledger"

PAYOUT_TYPE_COUNTS_SQL = _REFRESH_WALK_SQL + "," + _CURRENT_SQL + """
SELECT branch, source, type, count(*) AS rows FROM current_ledger GROUP BY ALL
"""

LEDGER_REPEATED_ROWS_SQL = _REFRESH_WALK_SQL + "," + _CURRENT_SQL + """
SELECT *, count(*) AS copies FROM current_ledger GROUP BY ALL HAVING count(*) >= 2
"""

DISTINCT_CUSTOMERS_PER_FEED_SQL = _REFRESH_WALK_SQL + "," + _CURRENT_SQL + """
SELECT branch, source, count(DISTINCT customer_name) AS customers, count(*) AS rows
FROM current_ledger GROUP BY ALL
"""

LEDGER_FEED_DATE_RANGE_SQL = _REFRESH_WALK_SQL + "," + _CURRENT_SQL + """
SELECT branch, source, min(payout_date) AS first_date, max(payout_date) AS last_date,
       count(*) AS rows, count(DISTINCT payout_date) AS days
FROM current_ledger GROUP BY ALL
"""

FEED_MONTHLY_TOTALS_SQL = _REFRESH_WALK_SQL + "," + _CURRENT_SQL + """
SELECT branch, source, CAST(date_trunc('month', payout_date) AS DATE) AS month, count(*) AS rows,
       count(*) FILTER (WHERE type = 'Purchase') AS purchases,
       count(*) FILTER (WHERE type = 'Refund') AS refunds,
       count(*) FILTER (WHERE type = 'Fee') AS fees,
       sum(gross_amount) AS gross_amount, sum(fee_amount) AS fee_amount, sum(net_amount) AS net_amount
FROM current_ledger GROUP BY ALL
"""

FEED_REFRESH_STATUS_SQL = _REFRESH_WALK_SQL + """
, per_feed AS (
  SELECT w.branch, w.source, count(*) AS drops,
         count(*) FILTER (WHERE w.outcome IN ('failed', 'held')) AS failed_drops,
         count(*) FILTER (WHERE w.outcome = 'failed') AS failed,
         max(w.mark) FILTER (WHERE w.outcome NOT IN ('failed', 'held')) AS handled_mark
  FROM walk w WHERE w.seq > 0 GROUP BY ALL),
per_row AS (
  SELECT branch, source,
         count(*) FILTER (WHERE row_outcome = 'appended') AS rows_appended,
         count(*) FILTER (WHERE row_outcome = 'late') AS rows_late,
         count(*) FILTER (WHERE row_outcome = 'undated') AS rows_undated
  FROM handled GROUP BY ALL),
dated AS (
  SELECT branch, source, count(*) AS dated_rows FROM (""" + IMPORT_LEDGER_HISTORY_SQL + """)
  GROUP BY ALL)
SELECT f.feed, f.branch, f.source,
       CASE WHEN coalesce(p.drops, 0) = 0 THEN 'missing input'
            WHEN coalesce(p.failed, 0) > 0 THEN 'error'
            WHEN coalesce(r.rows_appended, 0) > 0 THEN 'updated'
            WHEN coalesce(d.dated_rows, 0) > 0 THEN 'no new rows'
            ELSE 'no data' END AS status,
       s.mark AS mark_before,
       CASE WHEN s.mark IS NULL THEN p.handled_mark WHEN p.handled_mark IS NULL THEN s.mark
            ELSE greatest(s.mark, p.handled_mark) END AS mark_after,
       coalesce(p.drops, 0) AS drops, coalesce(p.failed_drops, 0) AS failed_drops,
       coalesce(r.rows_appended, 0) AS rows_appended, coalesce(r.rows_late, 0) AS rows_late,
       coalesce(r.rows_undated, 0) AS rows_undated
FROM feeds f
JOIN start s ON s.branch = f.branch AND s.source = f.source
LEFT JOIN per_feed p ON p.branch = f.branch AND p.source = f.source
LEFT JOIN per_row r ON r.branch = f.branch AND r.source = f.source
LEFT JOIN dated d ON d.branch = f.branch AND d.source = f.source
"""
