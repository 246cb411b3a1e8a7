"""Customer report jobs: who counts where, and which franchise leads.

The customer report has one row per vehicle record, several per owner, in
file order (``row_no``).  Two different populations feed the maps:

* *counted owners*: each owner's first row in file order, kept only when
  that first row says exactly ``NSW`` and has a postcode.  The state test
  comes after choosing the first row, so an owner first seen elsewhere is
  never counted;
* *franchise rows*: every NSW row with a postcode, one vote per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from payatlas.functions.labels import franchise_label
from payatlas.operators.grouping import first_per_key, leading_label
from payatlas.sources.tables import read_table, require_columns

REPORT_COLUMNS = ("row_no", "owner_id", "state", "p_code", "franchise")
HOME_STATE = "NSW"


def report_rows(spark: SparkSession, folder: str) -> DataFrame:
    report = read_table(spark, folder, "customer_report")
    require_columns(report, REPORT_COLUMNS, "customer_report")
    return report.select(*REPORT_COLUMNS)


def first_owner_rows(report: DataFrame,
                     columns: tuple[str, ...] = ("state", "p_code", "franchise")) -> DataFrame:
    """Each owner's first report row (null ids form one owner).

    Only ``columns`` travel with the first row, so callers that need fewer
    columns read fewer from the scan.
    """
    return first_per_key(report, ["owner_id"], "row_no", list(columns))


def counted_owners(report: DataFrame, state: str = HOME_STATE) -> DataFrame:
    """First rows that are in ``state`` exactly and have a postcode."""
    first = first_owner_rows(report, ("state", "p_code"))
    return first.where((F.col("state") == state) & F.col("p_code").isNotNull())


def owners_per_postcode(report: DataFrame, state: str = HOME_STATE) -> DataFrame:
    return (counted_owners(report, state).groupBy("p_code")
            .agg(F.count(F.lit(1)).alias("customers")))


def franchise_rows(report: DataFrame, state: str = HOME_STATE) -> DataFrame:
    """Every report row in ``state`` with a postcode, with its map label."""
    return (report.where((F.col("state") == state) & F.col("p_code").isNotNull())
            .select("p_code", franchise_label(F.col("franchise")).alias("label")))


def franchise_counts(report: DataFrame, state: str = HOME_STATE) -> DataFrame:
    return (franchise_rows(report, state).groupBy("p_code", "label")
            .agg(F.count(F.lit(1)).alias("rows")))


def leading_franchise(report: DataFrame, state: str = HOME_STATE) -> DataFrame:
    counts = franchise_counts(report, state)
    return (leading_label(counts, ["p_code"], "label", "rows")
            .withColumnRenamed("label", "franchise"))


# ---------------------------------------------------------------- jobs

def first_owner_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each owner's first customer report row in file order."""
    return first_owner_rows(report_rows(spark, folder)).select(
        "owner_id", "row_no", "state", "p_code", "franchise")


def customers_per_postcode(spark: SparkSession, folder: str) -> DataFrame:
    """Counted owners per postcode."""
    return owners_per_postcode(report_rows(spark, folder))


def franchise_recode_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw franchise spelling, the label it maps to, and its row count."""
    report = report_rows(spark, folder)
    return (report.groupBy("franchise").agg(F.count(F.lit(1)).alias("rows"))
            .select("franchise", franchise_label(F.col("franchise")).alias("label"), "rows"))


def franchise_counts_by_postcode(spark: SparkSession, folder: str) -> DataFrame:
    """NSW report rows per postcode and franchise label."""
    return franchise_counts(report_rows(spark, folder))


def dominant_franchise_by_postcode(spark: SparkSession, folder: str) -> DataFrame:
    """The franchise label with the most NSW rows in each postcode."""
    return leading_franchise(report_rows(spark, folder))


def tied_franchise_postcodes(spark: SparkSession, folder: str) -> DataFrame:
    """Postcodes where several labels share the highest row count."""
    counts = franchise_counts(report_rows(spark, folder))
    top = counts.groupBy("p_code").agg(F.max("rows").alias("top"))
    leaders = counts.join(top, "p_code").where(F.col("rows") == F.col("top"))
    return (leaders.groupBy("p_code")
            .agg(F.count(F.lit(1)).alias("tied"), F.first("top").alias("rows"),
                 F.min("label").alias("winner"))
            .where(F.col("tied") >= 2)
            .select("p_code", "tied", "rows", "winner"))


def owner_state_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Owners whose rows disagree on state; first-row order decides if they count."""
    report = report_rows(spark, folder).where(F.col("owner_id").isNotNull())
    first = F.min(F.struct("row_no", "state", "p_code"))
    per_owner = report.groupBy("owner_id").agg(
        first.alias("first"),
        F.countDistinct("state").alias("states"),
        F.count(F.lit(1)).alias("rows"))
    counted = ((F.col("first.state") == HOME_STATE)
               & F.col("first.p_code").isNotNull())
    return (per_owner.where(F.col("states") >= 2)
            .select("owner_id", F.col("first.state").alias("first_state"),
                    "states", "rows", F.coalesce(counted, F.lit(False)).alias("counted")))


# ------------------------------------------------------- reference SQL
# DuckDB statements over the input tables (registered as views under their
# names) that state what the jobs above return; the tests compare them.

FIRST_OWNER_RECORDS_SQL = """
SELECT owner_id, row_no, state, p_code, franchise
FROM (SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY row_no) AS rn
      FROM customer_report)
WHERE rn = 1
"""

CUSTOMERS_PER_POSTCODE_SQL = """
SELECT p_code, count(*) AS customers
FROM (SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY row_no) AS rn
      FROM customer_report)
WHERE rn = 1 AND state = 'NSW' AND p_code IS NOT NULL
GROUP BY p_code
"""

FRANCHISE_RECODE_AUDIT_SQL = """
SELECT franchise,
       CASE WHEN upper(franchise) IN ('BMW', 'KAWASAKI', 'KTM') THEN upper(franchise) ELSE 'NONE' END AS label,
       count(*) AS rows
FROM customer_report
GROUP BY franchise
"""

FRANCHISE_COUNTS_BY_POSTCODE_SQL = """
SELECT p_code,
       CASE WHEN upper(franchise) IN ('BMW', 'KAWASAKI', 'KTM') THEN upper(franchise) ELSE 'NONE' END AS label,
       count(*) AS rows
FROM customer_report
WHERE state = 'NSW' AND p_code IS NOT NULL
GROUP BY 1, 2
"""

DOMINANT_FRANCHISE_BY_POSTCODE_SQL = f"""
SELECT p_code, label AS franchise, rows
FROM (SELECT *, row_number() OVER (PARTITION BY p_code ORDER BY rows DESC, label) AS rn
      FROM ({FRANCHISE_COUNTS_BY_POSTCODE_SQL}))
WHERE rn = 1
"""

TIED_FRANCHISE_POSTCODES_SQL = f"""
WITH c AS ({FRANCHISE_COUNTS_BY_POSTCODE_SQL}),
     top AS (SELECT p_code, max(rows) AS rows FROM c GROUP BY p_code)
SELECT c.p_code, count(*) AS tied, any_value(top.rows) AS rows, min(c.label) AS winner
FROM c JOIN top ON c.p_code = top.p_code AND c.rows = top.rows
GROUP BY c.p_code
HAVING count(*) >= 2
"""

OWNER_STATE_CHANGES_SQL = """
WITH r AS (SELECT * FROM customer_report WHERE owner_id IS NOT NULL),
     f AS (SELECT owner_id, state AS first_state, p_code AS first_p_code
           FROM (SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY row_no) AS rn FROM r)
           WHERE rn = 1)
SELECT r.owner_id, any_value(f.first_state) AS first_state, count(DISTINCT r.state) AS states,
       count(*) AS rows,
       coalesce(any_value(f.first_state) = 'NSW' AND any_value(f.first_p_code) IS NOT NULL, false) AS counted
FROM r JOIN f ON r.owner_id = f.owner_id
GROUP BY r.owner_id
HAVING count(DISTINCT r.state) >= 2
"""
