"""The weekly refresh from raw CSV exports; all rows are made up for the tests."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from payatlas.plans import inbox as I
from payatlas.sources.ledger_store import LedgerStore
from payatlas.streaming import weekly

LEDGER = ("Payout Date,Type,Description,Customer Name,Gross Amount,Fee Amount,Net Amount\n"
          '2024-01-05,Purchase,0041," Ann ",10.0,-1.0,9.0\n'
          'NaT,Purchase,2,Bo,1,0,1\n2024-01-06,Fee,,"",0.0,-0.96,-0.96\n')
TURNED = ('Net Amount,Notes,Fee Amount,Gross Amount,Customer Name,Description,Type,Payout Date\r\n'
          '8.5,"x, y",-1.5,10,"Lee ""L""\nKim",7,Refund,2024-01-07\r\n')
PAYPAL = "Date,Description,Invoice ID,Name,Gross,Net\n"
NAME = "North_PayPal_Transactions.csv"


def week(day: int) -> datetime:
    return datetime(2024, 1, day)


@pytest.fixture
def tables(spark):
    feeds = spark.createDataFrame([("North_PayPal", "North", "PayPal"), ("South_PayPal", "South", "PayPal")],
                                  "feed string, branch string, source string")
    ledger = spark.createDataFrame([(NAME, LEDGER), (NAME, TURNED)], "file_name string, content string")
    files = [
        (NAME, week(10), PAYPAL + "07/01/2024,Sale,1,Old,5,4\n08/01/2024,Sale,2,Cy,20,18\n"),
        # The same name a week later, with other column order and an overlap.
        (NAME, week(17), "Net,Gross,Name,Invoice ID,Description,Date\n18,20,Cy,2,Sale,08/01/2024\n"
                         "27,30,Di,3,Sale,12/01/2024\n"),
        (NAME, week(18), PAYPAL),
        ("South_PayPal_Transactions.csv", week(10), "Date,Description,Invoice ID,Name,Gross\n08/01/2024,Sale,1,A,5\n"),
        ("South_PayPal_Transactions.csv", week(17), PAYPAL + "09/01/2024,Sale,1,A,5,4\n"),
        ("North_shopify_orders.csv", week(10), "Name,Total,Billing Name\n#1,5,A\n"),
    ]
    return feeds, ledger, spark.createDataFrame(files, "file_name string, dropped_at timestamp_ntz, content string")


def test_ledger_files_by_their_own_headers(spark, tables):
    rows = {tuple(r) for r in I.ledger_text(tables[1]).collect()}
    assert rows == {
        ("North", "PayPal", "2024-01-05", "Purchase", "0041", " Ann ", "10.0", "-1.0", "9.0"),
        ("North", "PayPal", "NaT", "Purchase", "2", "Bo", "1", "0", "1"),
        ("North", "PayPal", "2024-01-06", "Fee", None, "", "0.0", "-0.96", "-0.96"),
        ("North", "PayPal", "2024-01-07", "Refund", "7", 'Lee "L"\nKim', "10", "-1.5", "8.5")}
    with pytest.raises(ValueError, match="odd.csv"):
        I.ledger_text(spark.createDataFrame([("odd.csv", "Type\nFee\n")], "file_name string, content string"))


def test_same_name_every_week(spark, tables, tmp_path):
    store = LedgerStore(spark, f"file://{tmp_path}/ledger")
    for _ in range(2):  # the second run finds nothing new
        left = I.refresh_inbox(*tables, store)
        got = sorted((r["customer_name"], str(r["gross_amount"]), str(r["net_amount"]))
                     for r in store.appended().collect())
        assert got == [("Cy", "20.00", "18.00"), ("Di", "30.00", "27.00")]
        assert sorted((r["file_name"][:5], r["dropped_at"].day) for r in left.collect()) == [
            ("North", 10), ("South", 10), ("South", 17)]
        assert spark.read.parquet(store.path("archive")).count() == 3
    outcomes = {(r["branch"], r["dropped_at"].day): r["outcome"] for r in store.outcomes().collect()}
    assert outcomes == {("North", 10): "appended", ("North", 17): "appended", ("North", 18): "nothing new",
                        ("South", 10): "failed", ("South", 17): "held"}


def test_reused_names_in_a_stream_with_restarts(spark, tables, tmp_path):
    feeds, ledger, inbox = tables
    store, landing = LedgerStore(spark, f"file://{tmp_path}/ledger"), f"file://{tmp_path}/landing"
    orders = inbox.where(F.col("file_name").endswith("_shopify_orders.csv"))
    for day in (10, 17, 18):  # each week lands and is handled after a restart
        inbox.where(F.dayofmonth("dropped_at") == day).coalesce(1).write.mode("append").parquet(landing)
        weekly.refresh_from_landed(weekly.landed_files(spark, landing), feeds, ledger, orders, store,
                                   f"file://{tmp_path}/checkpoint").awaitTermination()
    found = sorted((r["customer_name"], str(r["net_amount"])) for r in store.appended().collect())
    assert found == [("Cy", "18.00"), ("Di", "27.00")]
    outcomes = {(r["branch"], r["dropped_at"].day): r["outcome"] for r in store.outcomes().collect()}
    assert outcomes == {("North", 10): "appended", ("North", 17): "appended", ("North", 18): "nothing new",
                        ("South", 10): "failed", ("South", 17): "held"}
    assert spark.read.parquet(store.path("archive")).count() == 3


def test_replaced_files_land_again(spark, tmp_path):
    folder, landing = tmp_path / "drop", f"file://{tmp_path}/landing"
    folder.mkdir()
    for number, text in enumerate(["a\n", "a\n", "b\n"]):
        (folder / NAME).write_text(text)
        os.utime(folder / NAME, (1_700_000_000 + 600 * (number // 2),) * 2)
        weekly.land_files(spark, f"file://{folder}", landing)
    assert sorted(r["content"] for r in spark.read.parquet(landing).collect()) == ["a\n", "b\n"]
