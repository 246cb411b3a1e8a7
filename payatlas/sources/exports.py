"""Reading the platforms' CSV exports and existing ledger CSV files.

CSV files are read with their header row and every column as text.
Columns are then picked by header **name**, never by position.  Spark binds
the columns of a multi-file CSV read by position, so files are grouped by
their header line and each group is read on its own; a file whose header
lacks a required name fails.  The drop's file name and arrival time come from
the file itself.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from payatlas import storage
from payatlas.plans.ledger import ORDERS_HEADERS, PlatformProfile
from payatlas.sources.tables import require_columns

# Header row of a ledger CSV file, in column order, and the column each
# header fills.
LEDGER_CSV_HEADERS = {
    "Payout Date": "payout_date",
    "Type": "type",
    "Description": "description",
    "Customer Name": "customer_name",
    "Gross Amount": "gross_amount",
    "Fee Amount": "fee_amount",
    "Net Amount": "net_amount",
}


def _read_text_csv(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    # Doubled quotes escape a quote; values stay text.  multiLine lets a
    # quoted field hold a newline (it makes each file one split).
    return (spark.read.option("header", True).option("escape", '"')
            .option("multiLine", True).option("inferSchema", False).option("enforceSchema", False)
            .csv(list(paths)))


def _by_header(spark: SparkSession, paths: Iterable[str], headers: dict[str, str],
               required: Iterable[str], what: str) -> DataFrame:
    """Rows of all files, with the columns that ``headers`` names."""
    layouts: dict[str, list[str]] = {}
    for path in paths:
        for file in storage.data_files(spark, path):
            layouts.setdefault(storage.first_line(spark, file), []).append(file)
    if not layouts:
        raise ValueError(f"no {what} to read")
    parts = []
    for files in layouts.values():
        raw = _read_text_csv(spark, files)
        present = {h: c for h, c in headers.items() if h in raw.columns}
        part = raw.select(*[F.col(f"`{h}`").alias(c) for h, c in present.items()],
                          F.col("_metadata.file_name").alias("file_name"),
                          F.col("_metadata.file_modification_time").cast("timestamp_ntz")
                          .alias("dropped_at"))
        require_columns(part, required, what)
        parts.append(part)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def read_export_csv(spark: SparkSession, paths: Iterable[str], profile: PlatformProfile) -> DataFrame:
    """One platform's export files as rows named like the payout tables."""
    return _by_header(spark, paths, profile.headers, profile.required, f"{profile.source} export")


def read_orders_csv(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Shopify orders export files (``Name``, ``Total``, ``Billing Name``)."""
    return _by_header(spark, paths, ORDERS_HEADERS, ["name", "total", "billing_name"],
                      "Shopify orders export").drop("dropped_at")


def read_ledger_csv(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Ledger files ``{branch}_{source}_Transactions.csv`` as ledger history text.

    Branch and source come from the file name, so rows match the history
    table and go through the same import (dated rows only, exact cents).
    """
    rows = _by_header(spark, paths, LEDGER_CSV_HEADERS, list(LEDGER_CSV_HEADERS.values()), "ledger file")
    parts = F.split(F.col("file_name"), "_")
    return rows.select(F.try_element_at(parts, F.lit(1)).alias("branch"),
                       F.try_element_at(parts, F.lit(2)).alias("source"),
                       *LEDGER_CSV_HEADERS.values())
