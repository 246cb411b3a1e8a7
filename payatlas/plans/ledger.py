"""Normalizing payout exports of three sales platforms into ledger form.

Each platform exports a different layout.  A :class:`PlatformProfile`
names, per platform, which export columns carry the ledger's values, how
its dates are written, which transaction types are purchases and refunds,
and which rows a pre-step removes.  :func:`normalize` applies a profile to
the export rows and yields the ledger form::

    branch, source, file_name, payout_date, type, description,
    customer_name, gross_amount, fee_amount, net_amount

``branch`` and ``source`` come from the drop's file name
(``{branch}_{source}_Transactions_{yyyymmdd}.csv``).  Rows of any type the
profile does not name are fees: gross 0, fee equal to net.  Money is exact
``decimal(18,2)``.

Alongside the ledger columns, :func:`normalize` can keep audit columns
(``dropped_at``, the raw date text, and flags for unreadable dates and
amounts) that the drop validation and the ledger refresh use.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from payatlas.functions import dates
from payatlas.functions.labels import transaction_kind
from payatlas.functions.money import MONEY, fee_from, parse_money, unreadable
from payatlas.session import new_run_folder
from payatlas.sources.tables import read_table, require_columns

LEDGER_COLUMNS = ["payout_date", "type", "description", "customer_name",
                  "gross_amount", "fee_amount", "net_amount"]
FEED_COLUMNS = ["branch", "source"]
NORMALIZED_COLUMNS = FEED_COLUMNS + ["file_name"] + LEDGER_COLUMNS
AUDIT_COLUMNS = ["dropped_at", "date_text", "bad_date", "bad_amount"]


def _not_equal(col: str, token: str) -> Column:
    return ~F.coalesce(F.col(col) == token, F.lit(False))


def _not_containing(col: str, text: str) -> Column:
    return ~F.coalesce(F.col(col).contains(text), F.lit(False))


@dataclass(frozen=True)
class PlatformProfile:
    """What one platform's export looks like and how it maps to the ledger.

    ``headers`` maps the export's CSV header names to the column names the
    jobs use, so CSV exports and already-tabled exports share one path.
    ``prestep`` lists ``(reason, keep-condition)`` pairs applied in order;
    a row failing a condition is removed with that reason.
    """

    source: str
    table: str
    date: str
    kind: str
    description: str
    customer: str | None
    gross: str
    net: str
    purchase: tuple[str, ...]
    refund: tuple[str, ...]
    parse_date: Callable[[Column], Column]
    headers: dict[str, str]
    prestep: tuple[tuple[str, Callable[[], Column]], ...] = field(default=())

    @property
    def required(self) -> list[str]:
        cols = ["file_name", "dropped_at", self.date, self.kind, self.description,
                self.gross, self.net]
        if self.customer:
            cols.append(self.customer)
        return cols


EBAY = PlatformProfile(
    source="eBay", table="ebay_payouts",
    date="payout_date", kind="type", description="order_number", customer="buyer_name",
    gross="gross_transaction_amount", net="net_amount",
    purchase=("Order",), refund=("Refund",),
    parse_date=dates.day_month_short_year,
    # Export header names of the eBay payout report.
    headers={"Payout date": "payout_date", "Type": "type", "Order number": "order_number",
             "Buyer name": "buyer_name", "Gross transaction amount": "gross_transaction_amount",
             "Net amount": "net_amount"},
    prestep=(("no_date", lambda: _not_equal("payout_date", "--")),
             ("no_gross", lambda: _not_equal("gross_transaction_amount", "--"))),
)

SHOPIFY = PlatformProfile(
    source="Shopify", table="shopify_payouts",
    date="payout_date", kind="type", description="order", customer=None,
    gross="amount", net="net",
    purchase=("charge",), refund=("refund",),
    parse_date=dates.iso_or_stamped_or_month_first,
    # Export header names of the Shopify payout transactions report.
    headers={"Payout Date": "payout_date", "Type": "type", "Order": "order",
             "Amount": "amount", "Fee": "fee", "Net": "net"},
)

PAYPAL = PlatformProfile(
    source="PayPal", table="paypal_payouts",
    date="date", kind="description", description="invoice_id", customer="name",
    gross="gross", net="net",
    purchase=("Sale",), refund=("Refund",),
    parse_date=dates.day_first,
    # Export header names of the PayPal activity download.
    headers={"Date": "date", "Description": "description", "Invoice ID": "invoice_id",
             "Name": "name", "Gross": "gross", "Fee": "fee", "Net": "net"},
    prestep=(("withdrawal", lambda: _not_containing("description", "Withdraw money")),),
)

PROFILES = {p.source: p for p in (EBAY, SHOPIFY, PAYPAL)}

# Header names of the Shopify orders export, mapped to the jobs' names.
ORDERS_HEADERS = {"Name": "name", "Total": "total", "Billing Name": "billing_name"}


def profile_for(source: str) -> PlatformProfile:
    try:
        return PROFILES[source]
    except KeyError:
        raise ValueError(f"unknown sales platform: {source!r}") from None


def file_part(col: str, index: int) -> Column:
    """The ``index``-th ``_``-separated part of a file name (0-based)."""
    return F.try_element_at(F.split(F.col(col), "_"), F.lit(index + 1))


def with_feed(df: DataFrame) -> DataFrame:
    return df.withColumns({"branch": file_part("file_name", 0),
                           "source": file_part("file_name", 1)})


def apply_prestep(df: DataFrame, profile: PlatformProfile) -> DataFrame:
    for _reason, keep in profile.prestep:
        df = df.where(keep())
    return df


def prestep_reason(profile: PlatformProfile) -> Column:
    """The reason the pre-step removes a row, null for kept rows."""
    reason = None
    for name, keep in reversed(profile.prestep):
        cond = ~keep()
        reason = F.when(cond, F.lit(name)) if reason is None \
            else F.when(cond, F.lit(name)).otherwise(reason)
    return reason if reason is not None else F.lit(None).cast("string")


def totalled_orders(orders: DataFrame) -> DataFrame:
    """Orders rows that carry a total, with the branch from their file name."""
    require_columns(orders, ["file_name", "name", "total", "billing_name"], "shopify_orders")
    return (orders.where(F.col("total").isNotNull())
            .select(file_part("file_name", 0).alias("order_branch"),
                    F.col("name").alias("order_name"), "billing_name"))


def normalize(raw: DataFrame, profile: PlatformProfile, orders: DataFrame | None = None,
              audit: bool = False) -> DataFrame:
    """Export rows of one platform in ledger form (see module docstring)."""
    require_columns(raw, profile.required, profile.table)
    df = with_feed(apply_prestep(raw, profile))
    if profile.customer is None:
        if orders is None:
            raise ValueError(f"{profile.source} payouts need the branch's orders")
        named = totalled_orders(orders)
        df = df.join(named,
                     (F.col("branch") == F.col("order_branch"))
                     & F.col(profile.description).eqNullSafe(F.col("order_name")),
                     "left")
        customer = F.col("billing_name")
    else:
        customer = F.col(profile.customer)

    kind = transaction_kind(F.col(profile.kind), profile.purchase, profile.refund)
    df = df.select(
        "branch", "source", "file_name", "dropped_at",
        F.col(profile.date).alias("date_text"),
        profile.parse_date(F.col(profile.date)).alias("payout_date"),
        kind.alias("type"),
        F.col(profile.description).alias("description"),
        customer.alias("customer_name"),
        F.col(profile.gross).alias("gross_text"),
        F.col(profile.net).alias("net_text"))
    is_fee = F.col("type") == "Fee"
    gross = F.when(is_fee, F.lit(0).cast(MONEY)).otherwise(parse_money(F.col("gross_text")))
    net = parse_money(F.col("net_text"))
    df = df.withColumns({"gross_amount": gross, "net_amount": net})
    df = df.withColumns({
        "fee_amount": fee_from(F.col("net_amount"), F.col("gross_amount")),
        "bad_date": unreadable(F.col("date_text"), F.col("payout_date")),
        "bad_amount": unreadable(F.col("net_text"), F.col("net_amount"))
        | (~is_fee & unreadable(F.col("gross_text"), F.col("gross_amount"))),
    })
    return df.select(*NORMALIZED_COLUMNS, *(AUDIT_COLUMNS if audit else []))


def listed_feeds(feeds: DataFrame) -> DataFrame:
    require_columns(feeds, ["feed", "branch", "source"], "feeds")
    return feeds.select("feed", "branch", "source")


def payout_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three platforms' export rows, keyed by platform name."""
    return {p.source: read_table(spark, folder, p.table) for p in PROFILES.values()}


def normalize_tables(feeds: DataFrame, orders: DataFrame, payouts: dict[str, DataFrame],
                     audit: bool = False) -> DataFrame:
    """All platforms' export rows in ledger form, for the listed feeds only."""
    parts = [normalize(payouts[source], profile_for(source),
                       orders if profile_for(source).customer is None else None, audit=audit)
             for source in PROFILES if source in payouts]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    # feeds is a short list of (branch, source) pairs; the planner broadcasts
    # it by its measured size.
    return union.join(listed_feeds(feeds).select("branch", "source"), ["branch", "source"],
                      "left_semi")


def normalize_feeds(spark: SparkSession, folder: str, audit: bool = False) -> DataFrame:
    """All platforms' export rows in ledger form, for the listed feeds only."""
    return normalize_tables(read_table(spark, folder, "feeds"),
                            read_table(spark, folder, "shopify_orders"),
                            payout_tables(spark, folder), audit=audit)


# ---------------------------------------------------------------- jobs

def normalize_ebay_payouts(spark: SparkSession, folder: str) -> DataFrame:
    """Every eBay payout row (after the pre-step) in ledger form."""
    return normalize(read_table(spark, folder, EBAY.table), EBAY)


def normalize_shopify_payouts(spark: SparkSession, folder: str) -> DataFrame:
    """Every Shopify payout row in ledger form, named from the branch's orders."""
    return normalize(read_table(spark, folder, SHOPIFY.table), SHOPIFY,
                     read_table(spark, folder, "shopify_orders"))


def normalize_paypal_payouts(spark: SparkSession, folder: str) -> DataFrame:
    """Every PayPal activity row except bank withdrawals in ledger form."""
    return normalize(read_table(spark, folder, PAYPAL.table), PAYPAL)


def normalize_all_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """One ledger-form table of every dropped row of every listed feed."""
    return normalize_feeds(spark, folder)


def prestep_dropped_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the platform pre-steps remove, per drop and reason."""
    parts = []
    for profile in (EBAY, PAYPAL):
        raw = read_table(spark, folder, profile.table)
        require_columns(raw, profile.required, profile.table)
        parts.append(raw.select("file_name", prestep_reason(profile).alias("reason"))
                     .where(F.col("reason").isNotNull()))
    removed = with_feed(parts[0].unionByName(parts[1]))
    return (removed.groupBy("file_name", "reason", "branch", "source")
            .agg(F.count(F.lit(1)).alias("rows")))


def drop_checks(spark: SparkSession, folder: str,
                quarantine_path: str | None = None) -> DataFrame:
    """Per drop of the three payout tables: row counts and unreadable values.

    Drops whose rows are all removed by the pre-step still get a row.  With
    ``quarantine_path``, the offending rows are written there as a Parquet
    table with their drop, every failed field, the order reference, the
    customer and the raw values.
    """
    counted, drops = [], []
    for profile in PROFILES.values():
        raw = read_table(spark, folder, profile.table)
        drops.append(raw.select("file_name", "dropped_at"))
        orders = read_table(spark, folder, "shopify_orders") if profile.customer is None else None
        counted.append(_row_checks(raw, profile, orders))
    checks = counted[0].unionByName(counted[1]).unionByName(counted[2])
    if quarantine_path:
        (with_feed(checks.where(F.size("failed_fields") > 0))
         .drop("bad_date", "bad_amount", "date_text")
         .write.mode("overwrite").parquet(quarantine_path))
    per_drop = checks.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("date_text").isNull()).alias("undated_rows"),
        F.count_if(F.col("bad_date")).alias("bad_date_rows"),
        F.count_if(F.col("bad_amount")).alias("bad_amount_rows"))
    all_drops = (drops[0].unionByName(drops[1]).unionByName(drops[2])
                 .groupBy("file_name").agg(F.min("dropped_at").alias("dropped_at")))
    out = with_feed(all_drops.join(per_drop, "file_name", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "file_name", "branch", "source", "dropped_at",
        *[F.coalesce(F.col(c), zero).alias(c)
          for c in ("rows", "undated_rows", "bad_date_rows", "bad_amount_rows")])


def _row_checks(raw: DataFrame, profile: PlatformProfile, orders: DataFrame | None) -> DataFrame:
    """Per export row after the pre-step: date text and unreadable flags.

    Validation counts export rows, so the orders join (which can repeat a
    row) is not applied; the customer name plays no part in the checks.
    """
    require_columns(raw, profile.required, profile.table)
    df = apply_prestep(raw, profile)
    kind = transaction_kind(F.col(profile.kind), profile.purchase, profile.refund)
    date = profile.parse_date(F.col(profile.date))
    is_fee = kind == "Fee"
    gross = parse_money(F.col(profile.gross))
    net = parse_money(F.col(profile.net))
    return df.select(
        "file_name",
        F.col(profile.date).alias("date_text"),
        unreadable(F.col(profile.date), date).alias("bad_date"),
        (unreadable(F.col(profile.net), net)
         | (~is_fee & unreadable(F.col(profile.gross), gross))).alias("bad_amount"),
        F.array_compact(F.array(
            F.when(unreadable(F.col(profile.date), date), F.lit(profile.date)),
            F.when(unreadable(F.col(profile.net), net), F.lit(profile.net)),
            F.when(~is_fee & unreadable(F.col(profile.gross), gross), F.lit(profile.gross))))
        .alias("failed_fields"),
        F.col(profile.description).alias("reference"),
        (F.col(profile.customer) if profile.customer else F.lit(None).cast("string")).alias("customer"),
        F.col(profile.date).alias("raw_date"), F.col(profile.kind).alias("raw_type"),
        F.col(profile.gross).alias("raw_gross"), F.col(profile.net).alias("raw_net"))


def validate_payout_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Per drop: rows, and rows with missing or unreadable dates and amounts.

    The offending rows go to a quarantine table in a fresh run folder.
    """
    return drop_checks(spark, folder, new_run_folder(spark, "quarantine") + "/rows")


def unmatched_shopify_payouts(spark: SparkSession, folder: str) -> DataFrame:
    """Shopify order references with no totalled row in the branch's orders."""
    payouts = with_feed(read_table(spark, folder, SHOPIFY.table)).where(F.col("order").isNotNull())
    named = totalled_orders(read_table(spark, folder, "shopify_orders"))
    unmatched = payouts.join(named, (F.col("branch") == F.col("order_branch"))
                             & (F.col("order") == F.col("order_name")), "left_anti")
    return unmatched.groupBy("branch", "order").agg(F.count(F.lit(1)).alias("payout_rows"))


def duplicate_shopify_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose totalled row appears more than once."""
    named = totalled_orders(read_table(spark, folder, "shopify_orders"))
    return (named.groupBy(F.col("order_branch").alias("branch"), F.col("order_name").alias("name"))
            .agg(F.count(F.lit(1)).alias("totalled_rows"))
            .where(F.col("totalled_rows") > 1))


def cross_drop_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions exported in more than one drop of a feed."""
    rows = normalize_feeds(spark, folder)
    keys = FEED_COLUMNS + LEDGER_COLUMNS
    return (rows.groupBy(*keys)
            .agg(F.countDistinct("file_name").alias("drops"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("drops") >= 2))


# ------------------------------------------------------- reference SQL
# DuckDB statements over the input tables that state what some of the jobs
# above return; the tests compare them.

PRESTEP_DROPPED_ROWS_SQL = """
SELECT file_name, reason, split_part(file_name, '_', 1) AS branch,
       split_part(file_name, '_', 2) AS source, count(*) AS rows
FROM (SELECT file_name,
             CASE WHEN payout_date = '--' THEN 'no_date'
                  WHEN gross_transaction_amount = '--' THEN 'no_gross' END AS reason
      FROM ebay_payouts
      UNION ALL
      SELECT file_name, CASE WHEN contains(description, 'Withdraw money') THEN 'withdrawal' END
      FROM paypal_payouts)
WHERE reason IS NOT NULL
GROUP BY ALL
"""

DUPLICATE_SHOPIFY_ORDERS_SQL = """
SELECT split_part(file_name, '_', 1) AS branch, name, count(*) AS totalled_rows
FROM shopify_orders
WHERE total IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
"""

UNMATCHED_SHOPIFY_PAYOUTS_SQL = """
SELECT split_part(p.file_name, '_', 1) AS branch, p."order", count(*) AS payout_rows
FROM shopify_payouts p
WHERE p."order" IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shopify_orders o
                  WHERE o.total IS NOT NULL AND o.name = p."order"
                    AND split_part(o.file_name, '_', 1) = split_part(p.file_name, '_', 1))
GROUP BY ALL
"""

# Platform rows before money parsing: feed, dates, kinds, texts.
_EBAY_ROWS_SQL = r"""
SELECT split_part(file_name, '_', 1) AS branch, split_part(file_name, '_', 2) AS source, file_name,
       dropped_at, payout_date AS date_text,
       CAST(try_strptime(payout_date, '%d-%b-%y') AS DATE) AS payout_date,
       CASE type WHEN 'Order' THEN 'Purchase' WHEN 'Refund' THEN 'Refund' ELSE 'Fee' END AS type,
       order_number AS description, buyer_name AS customer_name,
       gross_transaction_amount AS gross_text, net_amount AS net_text
FROM ebay_payouts
WHERE payout_date IS DISTINCT FROM '--' AND gross_transaction_amount IS DISTINCT FROM '--'
"""

_PAYPAL_ROWS_SQL = r"""
SELECT split_part(file_name, '_', 1) AS branch, split_part(file_name, '_', 2) AS source, file_name,
       dropped_at, date AS date_text,
       CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS payout_date,
       CASE description WHEN 'Sale' THEN 'Purchase' WHEN 'Refund' THEN 'Refund' ELSE 'Fee' END AS type,
       invoice_id AS description, name AS customer_name, gross AS gross_text, net AS net_text
FROM paypal_payouts
WHERE NOT coalesce(contains(description, 'Withdraw money'), false)
"""

_SHOPIFY_ROWS_SQL = r"""
SELECT split_part(p.file_name, '_', 1) AS branch, split_part(p.file_name, '_', 2) AS source,
       p.file_name, p.dropped_at, p.payout_date AS date_text,
       CASE WHEN regexp_full_match(p.payout_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(p.payout_date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(p.payout_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
                 AND try_strptime(p.payout_date, '%Y-%m-%d %H:%M:%S %z') IS NOT NULL
              THEN CAST(try_strptime(substr(p.payout_date, 1, 10), '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(p.payout_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(p.payout_date, '%m/%d/%Y') AS DATE) END AS payout_date,
       CASE p.type WHEN 'charge' THEN 'Purchase' WHEN 'refund' THEN 'Refund' ELSE 'Fee' END AS type,
       p."order" AS description, o.billing_name AS customer_name,
       p.amount AS gross_text, p.net AS net_text
FROM shopify_payouts p
LEFT JOIN (SELECT split_part(file_name, '_', 1) AS order_branch, name, billing_name
           FROM shopify_orders WHERE total IS NOT NULL) o
  ON o.order_branch = split_part(p.file_name, '_', 1) AND o.name IS NOT DISTINCT FROM p."order"
"""


def _ledger_form_sql(rows_sql: str) -> str:
    """Money parsed and checked: the ledger columns plus audit columns."""
    return f"""
SELECT branch, source, file_name, payout_date, type, description, customer_name, gross_amount,
       CAST(net_amount - gross_amount AS DECIMAL(18,2)) AS fee_amount, net_amount, dropped_at,
       date_text IS NOT NULL AND payout_date IS NULL AS bad_date,
       (net_text IS NOT NULL AND net_amount IS NULL)
         OR (type <> 'Fee' AND gross_text IS NOT NULL AND gross_amount IS NULL) AS bad_amount
FROM (SELECT *,
             CASE WHEN type = 'Fee' THEN CAST(0 AS DECIMAL(18,2))
                  ELSE try_cast(replace(gross_text, ',', '') AS DECIMAL(18,2)) END AS gross_amount,
             try_cast(replace(net_text, ',', '') AS DECIMAL(18,2)) AS net_amount
      FROM ({rows_sql}))
"""


_LEDGER_COLUMNS_SQL = ("branch, source, file_name, payout_date, type, description, customer_name, "
                       "gross_amount, fee_amount, net_amount")

NORMALIZE_EBAY_PAYOUTS_SQL = f"SELECT {_LEDGER_COLUMNS_SQL} FROM ({_ledger_form_sql(_EBAY_ROWS_SQL)})"
NORMALIZE_PAYPAL_PAYOUTS_SQL = f"SELECT {_LEDGER_COLUMNS_SQL} FROM ({_ledger_form_sql(_PAYPAL_ROWS_SQL)})"
NORMALIZE_SHOPIFY_PAYOUTS_SQL = f"SELECT {_LEDGER_COLUMNS_SQL} FROM ({_ledger_form_sql(_SHOPIFY_ROWS_SQL)})"

# Every listed feed's rows in ledger form, with arrival time and audit flags.
AUDITED_FEED_ROWS_SQL = f"""
SELECT n.* FROM (
  ({_ledger_form_sql(_EBAY_ROWS_SQL)}) UNION ALL ({_ledger_form_sql(_SHOPIFY_ROWS_SQL)})
  UNION ALL ({_ledger_form_sql(_PAYPAL_ROWS_SQL)})) n
WHERE EXISTS (SELECT 1 FROM feeds f WHERE f.branch = n.branch AND f.source = n.source)
"""

NORMALIZE_ALL_FEEDS_SQL = f"SELECT {_LEDGER_COLUMNS_SQL} FROM ({AUDITED_FEED_ROWS_SQL})"
VALIDATE_PAYOUT_DROPS_SQL = r"""
WITH checks AS (
  SELECT file_name, payout_date AS date_text,
         CAST(try_strptime(payout_date, '%d-%b-%y') AS DATE) AS d,
         type NOT IN ('Order', 'Refund') OR type IS NULL AS is_fee,
         gross_transaction_amount AS gross, net_amount AS net
  FROM ebay_payouts
  WHERE payout_date IS DISTINCT FROM '--' AND gross_transaction_amount IS DISTINCT FROM '--'
  UNION ALL
  SELECT file_name, payout_date,
         CASE WHEN regexp_full_match(payout_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(payout_date, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(payout_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
                   AND try_strptime(payout_date, '%Y-%m-%d %H:%M:%S %z') IS NOT NULL
                THEN CAST(try_strptime(substr(payout_date, 1, 10), '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(payout_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(payout_date, '%m/%d/%Y') AS DATE) END,
         type NOT IN ('charge', 'refund') OR type IS NULL, amount, net
  FROM shopify_payouts
  UNION ALL
  SELECT file_name, date,
         CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END,
         description NOT IN ('Sale', 'Refund') OR description IS NULL, gross, net
  FROM paypal_payouts
  WHERE NOT coalesce(contains(description, 'Withdraw money'), false)),
drops AS (
  SELECT file_name, min(dropped_at) AS dropped_at FROM (
    SELECT file_name, dropped_at FROM ebay_payouts UNION ALL
    SELECT file_name, dropped_at FROM shopify_payouts UNION ALL
    SELECT file_name, dropped_at FROM paypal_payouts) GROUP BY file_name),
per_drop AS (
  SELECT file_name, count(*) AS rows,
         count(*) FILTER (WHERE date_text IS NULL) AS undated_rows,
         count(*) FILTER (WHERE date_text IS NOT NULL AND d IS NULL) AS bad_date_rows,
         count(*) FILTER (WHERE (net IS NOT NULL AND try_cast(replace(net, ',', '') AS DECIMAL(18,2)) IS NULL)
                             OR (NOT is_fee AND gross IS NOT NULL
                                 AND try_cast(replace(gross, ',', '') AS DECIMAL(18,2)) IS NULL)) AS bad_amount_rows
  FROM checks GROUP BY file_name)
SELECT d.file_name, split_part(d.file_name, '_', 1) AS branch, split_part(d.file_name, '_', 2) AS source,
       d.dropped_at, coalesce(p.rows, 0) AS rows, coalesce(p.undated_rows, 0) AS undated_rows,
       coalesce(p.bad_date_rows, 0) AS bad_date_rows, coalesce(p.bad_amount_rows, 0) AS bad_amount_rows
FROM drops d LEFT JOIN per_drop p ON p.file_name = d.file_name
"""

CROSS_DROP_REPEATS_SQL = f"""
SELECT branch, source, payout_date, type, description, customer_name, gross_amount, fee_amount,
       net_amount, count(DISTINCT file_name) AS drops, count(*) AS rows
FROM ({NORMALIZE_ALL_FEEDS_SQL})
GROUP BY ALL
HAVING count(DISTINCT file_name) >= 2
"""
