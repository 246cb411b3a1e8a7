import datetime as dt
import tempfile

from payatlas.plans import refresh as R
from payatlas.plans.refresh import RefreshInputs, refresh
from payatlas.sources.ledger_store import APPENDED_SCHEMA, LedgerStore
from test_ledger import EBAY, ORDERS, PAYPAL, SHOPIFY

# Names, order references and amounts in these rows are made up for the tests.
HISTORY = ("branch string, source string, payout_date string, type string, description string, "
           "customer_name string, gross_amount string, fee_amount string, net_amount string")
FEEDS = "feed string, branch string, source string"


def drop(day):
    return f"Tallowood_PayPal_Transactions_202410{day:02d}.csv", dt.datetime(2024, 10, day, 6)


def paypal_row(day, date, net="1.00", kind="Sale"):
    name, at = drop(day)
    return (name, at, date, kind, "Cust", net, "0", net, "INV-1")


def inputs(folder, paypal, history, feeds=None):
    folder("feeds", feeds or [("Tallowood_PayPal", "Tallowood", "PayPal"),
                              ("Tallowood_eBay", "Tallowood", "eBay")], FEEDS)
    folder("paypal_payouts", paypal, PAYPAL)
    folder("ebay_payouts", [], EBAY)
    folder("shopify_payouts", [], SHOPIFY)
    folder("shopify_orders", [], ORDERS)
    folder("ledger_history", history, HISTORY)


def run(spark, folder, store=None):
    store = store or LedgerStore(spark, tempfile.mkdtemp(prefix="ledger-"))
    return refresh(spark, RefreshInputs.from_folder(spark, folder.path), store)


HIST = [("Tallowood", "PayPal", "2024-10-05", "Purchase", "INV-0", "A", "53.4", "-1.740000000000002", "51.66"),
        ("Tallowood", "PayPal", "TBC", "Purchase", "INV-0", "A", "1", "0", "1"),
        ("Tallowood", "PayPal", None, "Fee", "INV-0", "A", "0", "1", "1"),
        ("Tallowood", "PayPal", "2024-02-30", "Fee", "INV-0", "A", "0", "1", "1"),
        ("Other", "PayPal", "2020-01-01", "Fee", "x", None, "0", "1", "1")]


def test_cutoff_is_strict_and_keeps_repeats(spark, folder):
    inputs(folder, [paypal_row(11, "4/10/2024"), paypal_row(11, "5/10/2024"),
                    paypal_row(11, "6/10/2024"), paypal_row(11, "6/10/2024")], HIST)
    result = run(spark, folder)
    appended = result.store.appended(result.run_id).collect()
    assert [r["payout_date"] for r in appended] == [dt.date(2024, 10, 6)] * 2
    side = result.store.side_rows(result.run_id).collect()
    assert sorted(r["reason"] for r in side) == ["late", "late"]
    assert {r["mark"] for r in side} == {dt.date(2024, 10, 5)}
    current = result.store.current()
    # Dated history (including the unlisted feed) plus two appended rows.
    assert current.count() == 2 + 2


def test_failed_drop_holds_later_drops(spark, folder):
    inputs(folder, [paypal_row(11, "7/10/2024"),
                    paypal_row(18, "12/10/2024"), paypal_row(18, "October 13"),
                    paypal_row(25, "20/10/2024")], HIST)
    result = run(spark, folder)
    plan = {r["file_name"][-12:-4]: (r["outcome"], r["mark_before"], r["mark_after"])
            for r in spark.read.parquet(result.plan_path).collect()}
    assert plan["20241011"] == ("appended", dt.date(2024, 10, 5), dt.date(2024, 10, 7))
    assert plan["20241018"] == ("failed", dt.date(2024, 10, 7), dt.date(2024, 10, 7))
    assert plan["20241025"] == ("held", dt.date(2024, 10, 7), dt.date(2024, 10, 7))
    status = {r["feed"]: r.asDict() for r in
              R.ledger_status(spark.read.parquet(f"{folder.path}/feeds.parquet"), result.store).collect()}
    assert status["Tallowood_PayPal"]["status"] == "error"
    assert status["Tallowood_PayPal"]["failed_drops"] == 2
    assert status["Tallowood_eBay"]["status"] == "missing input"


def test_bad_amount_fails_only_new_rows(spark, folder):
    inputs(folder, [paypal_row(11, "1/10/2024", net="oops"), paypal_row(11, "8/10/2024")], HIST)
    result = run(spark, folder)
    assert result.store.appended(result.run_id).count() == 1
    inputs(folder, [paypal_row(11, "9/10/2024", net="oops")], HIST)
    result = run(spark, folder)
    assert result.store.appended(result.run_id).count() == 0
    outcome = spark.read.parquet(result.plan_path).first()["outcome"]
    assert outcome == "failed"


def test_rerun_and_restart_append_once(spark, folder):
    inputs(folder, [paypal_row(11, "7/10/2024"), paypal_row(18, "12/10/2024")], HIST)
    store = LedgerStore(spark, tempfile.mkdtemp(prefix="ledger-"))
    first = run(spark, folder, store)
    assert first.store.appended(first.run_id).count() == 2
    again = run(spark, folder, store)
    assert again.store.appended(again.run_id).count() == 0
    assert store.appended().count() == 2


def test_stop_before_commit_is_repaired(spark, folder):
    inputs(folder, [paypal_row(11, "7/10/2024")], HIST)
    store = LedgerStore(spark, tempfile.mkdtemp(prefix="ledger-"))
    # Data written for the drop but no commit row: as after a stop mid-run.
    rows = spark.createDataFrame(
        [(dt.date(2024, 10, 7), "Purchase", "INV-1", "Cust", None, None, None, "Tallowood",
          "PayPal", drop(11)[0])], APPENDED_SCHEMA)
    store.write_appended(rows)
    assert store.appended().count() == 0
    run(spark, folder, store)
    assert store.appended().count() == 1


def test_history_import_and_marks(spark, folder):
    inputs(folder, [], HIST)
    typed = R.import_ledger_history(spark, folder.path).collect()
    assert len(typed) == 2
    row = next(r for r in typed if r["branch"] == "Tallowood")
    assert str(row["gross_amount"]) == "53.40" and str(row["fee_amount"]) == "-1.74"
    rejected = sorted(r["reason"] for r in R.history_rejected_rows(spark, folder.path).collect())
    assert rejected == ["bad_date", "bad_date", "undated"]
    marks = {r["feed"]: (r["mark"], r["dated_rows"])
             for r in R.ledger_high_water_marks(spark, folder.path).collect()}
    assert marks == {"Tallowood_PayPal": (dt.date(2024, 10, 5), 1), "Tallowood_eBay": (None, 0)}


def test_refresh_on_tables_is_consistent(spark, sf001):
    status = R.feed_refresh_status(spark, sf001).collect()
    outcomes = R.drop_refresh_outcomes(spark, sf001)
    appended = R.refresh_ledger(spark, sf001)
    late = R.late_payout_rows(spark, sf001)
    assert sum(r["rows_appended"] for r in status) == appended.count()
    assert sum(r["rows_late"] + r["rows_undated"] for r in status) == late.count()
    assert outcomes.count() == sum(r["drops"] for r in status)
    ranges = {(r["branch"], r["source"]): r["last_date"]
              for r in R.ledger_feed_date_range(spark, sf001).collect()}
    for r in status:
        if r["mark_after"] is not None:
            assert ranges[(r["branch"], r["source"])] == r["mark_after"]


def test_ledger_csv_round_trip(spark, sf001):
    import glob
    import os
    from payatlas.session import new_run_folder
    out = new_run_folder(spark, "csv-test")
    ledger = R.current_ledger(spark, sf001)
    R.write_ledger_csv(ledger, out)
    files = sorted(glob.glob(os.path.join(out, "*_Transactions.csv")))
    assert len(files) == ledger.select("branch", "source").distinct().count()
    back = (spark.read.option("header", True).option("escape", '"').csv(files[0]))
    assert back.columns == R.CSV_HEADERS
    dates = [r[0] for r in back.select("Payout Date").collect()]
    assert dates == sorted(dates)


def test_ledger_csv_by_many_tasks(spark, tmp_path):
    import csv
    import datetime as dt
    from decimal import Decimal
    names = ["Ann", None, "", 'Lee "L", Kim', "two\nlines", " Zoë "]
    rows = [("B", "eBay" if i % 5 else "PayPal", dt.date(2024, 1, 1 + i * 7 % 20), "Fee", f"{i:04}", names[i % 6],
             Decimal("1.50"), None, Decimal(i)) for i in range(400)]
    ledger = spark.createDataFrame(rows, "branch string, source string, payout_date date, type string, description string, "
                                         "customer_name string, gross_amount decimal(18,2), fee_amount decimal(18,2), "
                                         "net_amount decimal(18,2)")
    R.write_ledger_csv(ledger, f"file://{tmp_path}", tasks=7)
    assert len(list(tmp_path.glob("_staged/feed=B_eBay/part-*"))) > 2
    for source in ("eBay", "PayPal"):
        with open(tmp_path / f"B_{source}_Transactions.csv", newline="") as file:
            head, *found = csv.reader(file)
        dates = [r[0] for r in found]
        assert head == R.CSV_HEADERS and dates == sorted(dates)
        assert sorted(found) == sorted([str(r[2]), "Fee", r[4], r[5] or "", "1.50", "", f"{r[8]}.00"]
                                       for r in rows if r[1] == source)


def test_monthly_totals_add_up(spark, sf001):
    from pyspark.sql import functions as F
    totals = R.feed_monthly_totals(spark, sf001)
    ledger = R.current_ledger(spark, sf001)
    got = totals.agg(F.sum("rows"), F.sum("net_amount"), F.sum("purchases") + F.sum("refunds")
                     + F.sum("fees")).first()
    want = ledger.agg(F.count(F.lit(1)), F.sum("net_amount")).first()
    assert got[0] == want[0] and got[1] == want[1]
    assert got[2] == ledger.where(F.col("type").isin("Purchase", "Refund", "Fee")).count()
