"""Jobs over storage that only Spark's file systems reach, and their restarts."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from payatlas import storage
from payatlas.functions import dates
from payatlas.plans import refresh as R
from payatlas.plans.ledger import PROFILES
from payatlas.sources.exports import read_export_csv
from payatlas.sources.ledger_store import LedgerStore
from payatlas.streaming.drops import Inbox, refresh_stream
from test_refresh import HIST, inputs, paypal_row


@pytest.fixture
def mounted(spark):
    """A folder under an address that local file functions can't open."""
    local = tempfile.mkdtemp(prefix="mounted-")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    name = local.rpartition("-")[2].replace("_", "x")
    conf.set(f"fs.viewfs.mounttable.{name}.link./data", f"file://{local}")
    return f"viewfs://{name}/data"


def test_refresh_on_mounted_storage(spark, folder, mounted):
    inputs(folder, [paypal_row(11, "7/10/2024"), paypal_row(18, "12/10/2024")], HIST)
    store = LedgerStore(spark, f"{mounted}/ledger")
    for expected in (2, 2):
        R.refresh(spark, R.RefreshInputs.from_folder(spark, folder.path), store)
        assert store.appended().count() == expected
        assert store.has_history()


def test_stream_on_mounted_storage_archives_drops(spark, folder, mounted):
    inputs(folder, [paypal_row(11, "7/10/2024"), paypal_row(18, "October 13")], HIST)
    given = R.RefreshInputs.from_folder(spark, folder.path)
    inbox = Inbox(f"{mounted}/inbox", archive_root=f"{mounted}/archive")
    given.payouts["PayPal"].write.partitionBy("file_name").parquet(inbox.folder("paypal_payouts"))
    store = LedgerStore(spark, f"{mounted}/ledger")
    refresh_stream(spark, inbox, given.feeds, given.orders, given.history, store,
                   f"{mounted}/checkpoint").awaitTermination()
    assert store.appended().count() == 1
    left = [e.name for e in storage.entries(spark, inbox.folder("paypal_payouts")) if e.is_folder]
    assert len(left) == 1 and "20241018" in left[0]


def test_direct_address_follows_mounts_and_the_default_storage(spark, mounted, tmp_path):
    storage.make_folder(spark, f"{mounted}/a")
    assert storage.direct_address(spark, f"{mounted}/a").startswith("file:/")
    assert storage.direct_address(spark, str(tmp_path)) == f"file:{tmp_path}"


@pytest.mark.parametrize("step", ["write_history", "write_appended", "write_side", "commit", "write_open_drops"])
def test_reports_survive_a_stop_after_each_step(spark, folder, monkeypatch, step):
    inputs(folder, [paypal_row(11, "7/10/2024"), paypal_row(11, "1/10/2024"), paypal_row(18, "October 13")], HIST)
    given = R.RefreshInputs.from_folder(spark, folder.path)
    store = LedgerStore(spark, tempfile.mkdtemp(prefix="ledger-"))
    whole = getattr(LedgerStore, step)

    def stop_after(self, *args, **options):
        whole(self, *args, **options)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(LedgerStore, step, stop_after)
        with pytest.raises(KeyboardInterrupt):
            R.refresh(spark, given, store)
    R.refresh(spark, given, store)
    assert [r.payout_date for r in store.appended().collect()] == [dt.date(2024, 10, 7)]
    assert store.side_rows().count() == 1
    assert sorted(r.outcome for r in store.outcomes().collect()) == ["appended", "failed"]
    status = {r.feed: r for r in R.ledger_status(given.feeds, store).collect()}["Tallowood_PayPal"]
    assert (status.status, status.drops, status.rows_appended, status.mark_before) == (
        "error", 2, 1, dt.date(2024, 10, 5))


def test_unreadable_ledger_raises(spark, tmp_path):
    (tmp_path / "commits").mkdir()
    (tmp_path / "commits" / "part-0.parquet").write_text("not a table")  # damaged on purpose
    with pytest.raises(Exception):
        LedgerStore(spark, str(tmp_path)).commits().collect()


def test_exports_with_different_headers(spark, tmp_path):
    # Made-up exports.
    (tmp_path / "a.csv").write_text("Date,Description,Invoice ID,Name,Gross,Fee,Net\n5/10/2024,Sale,1, Ann ,20,2,18\n")
    (tmp_path / "b.csv").write_text("Net,Note,Gross,Date,Description,Invoice ID,Name\r\n18,x,20,5/10/2024,Sale,2,Bob\r\n")
    found = read_export_csv(spark, [str(tmp_path)], PROFILES["PayPal"]).orderBy("invoice_id").collect()
    assert [(r.gross, r.net, r.name) for r in found] == [("20", "18", " Ann "), ("20", "18", "Bob")]


def test_written_ledger_keeps_outer_spaces(spark, tmp_path):
    ledger = spark.createDataFrame([("B", "eBay", dt.date(2024, 1, 2), "Fee", "007", " Ann ", None, None, None)],
                                   "branch string, source string, payout_date date, type string, description string, "
                                   "customer_name string, gross_amount double, fee_amount double, net_amount double")
    R.write_ledger_csv(ledger, str(tmp_path))
    assert (tmp_path / "B_eBay_Transactions.csv").read_text().splitlines()[1].startswith("2024-01-02,Fee,007, Ann ,")


def test_days_have_two_digits_at_most(spark):
    row = spark.range(1).select(
        dates.day_month_short_year(F.lit("005-Oct-24")), dates.day_first(F.lit("005/10/2024")),
        dates.iso_or_stamped_or_month_first(F.lit("010/5/2024")), dates.day_first(F.lit("5/10/2024"))).first()
    assert tuple(row) == (None, None, None, dt.date(2024, 10, 5))


def test_orders_and_missing_transactions(spark, folder):
    inputs(folder, [paypal_row(11, "4/10/2024"), paypal_row(18, "4/10/2024"), paypal_row(18, "4/10/2024"),
                    paypal_row(18, "6/10/2024")], HIST)
    missing = R.missing_ledger_transactions(spark, folder.path).collect()
    assert [(r.payout_date, r.exported, r.in_ledger, r.missing) for r in missing] == [(dt.date(2024, 10, 4), 2, 0, 2)]
    history = [("Tallowood", "Shopify", "2024-10-01", kind, "#H1", "A", gross, "1.5", "0")
               for kind, gross in (("Purchase", "60"), ("Purchase", "60"), ("Refund", "-5"))]
    inputs(folder, [], history)
    folder("shopify_orders", [("Tallowood_shopify_orders.csv", name, total, "A") for name, total in
                              (("#H1", "1,100.00"), ("#H1", None), ("#H2", "7"), (None, "8"), ("#H3", "N/A"))],
           "file_name string, name string, total string, billing_name string")
    found = {r.name: tuple(map(lambda x: None if x is None else float(x), r[2:]))
             for r in R.reconcile_shopify_orders(spark, folder.path).collect()}
    assert found == {"#H1": (1100, 120, -5, 4.5, 980), "#H2": (7, 0, 0, 0, 7), "#H3": (None, 0, 0, 0, None)}
