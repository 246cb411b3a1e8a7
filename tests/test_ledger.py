import datetime as dt
from decimal import Decimal

import pytest

from oracle import assert_same
from payatlas.plans import ledger as L

# Names, order references and amounts in these rows are made up for the tests.
EBAY = ("file_name string, dropped_at timestamp_ntz, payout_date string, type string, "
        "order_number string, buyer_name string, gross_transaction_amount string, "
        "net_amount string, item_title string")
SHOPIFY = ("file_name string, dropped_at timestamp_ntz, payout_date string, type string, "
           "`order` string, amount string, fee string, net string")
ORDERS = "file_name string, name string, total string, billing_name string"
PAYPAL = ("file_name string, dropped_at timestamp_ntz, date string, description string, "
          "name string, gross string, fee string, net string, invoice_id string")
T0 = dt.datetime(2024, 10, 11, 6, 0)
D = Decimal


def rows_of(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", [
    ("prestep", L.prestep_dropped_rows, L.PRESTEP_DROPPED_ROWS_SQL),
    ("duplicates", L.duplicate_shopify_orders, L.DUPLICATE_SHOPIFY_ORDERS_SQL),
    ("unmatched", L.unmatched_shopify_payouts, L.UNMATCHED_SHOPIFY_PAYOUTS_SQL),
    ("ebay", L.normalize_ebay_payouts, L.NORMALIZE_EBAY_PAYOUTS_SQL),
    ("paypal", L.normalize_paypal_payouts, L.NORMALIZE_PAYPAL_PAYOUTS_SQL),
    ("shopify", L.normalize_shopify_payouts, L.NORMALIZE_SHOPIFY_PAYOUTS_SQL),
    ("all_feeds", L.normalize_all_feeds, L.NORMALIZE_ALL_FEEDS_SQL),
    ("validate", L.validate_payout_drops, L.VALIDATE_PAYOUT_DROPS_SQL),
    ("cross_drop", L.cross_drop_repeats, L.CROSS_DROP_REPEATS_SQL),
])
def test_matches_reference_sql(spark, data_root, which, name, job, sql):
    folder = f"{data_root}/{which}"
    assert_same(job(spark, folder), folder, sql)


def test_ebay_rows(spark, folder):
    f = "Tallowood_eBay_Transactions_20241011.csv"
    folder("ebay_payouts", [
        (f, T0, "5-Oct-24", "Order", "1-2", "Ana O'Neil", "1,200.00", "1,150.50", "x"),
        (f, T0, "01-Jan-68", "Refund", "1-3", "B", "-10.00", "-10.00", None),
        (f, T0, "01-Jan-69", "Other fee", "--", "--", "junk", "-3.00", None),
        (f, T0, "--", "Order", "1-4", "C", "5.00", "5.00", None),
        (f, T0, "02-Jan-24", "Order", "1-5", "D", "--", "5.00", None),
        (f, T0, "03-Jan-24", "Order", "1-6", "E", None, "5.00", None),
        (f, T0, "03-Jan-24", "Order", "1-6", "E", None, "5.00", None),
        (f, T0, "31-Feb-24", "Order", "1-7", "F", "1.005", "1.005", None),
    ], EBAY)
    out = rows_of(L.normalize_ebay_payouts(spark, folder.path))
    assert len(out) == 6
    by_desc = {}
    for r in out:
        by_desc.setdefault(r["description"], []).append(r)
    first = by_desc["1-2"][0]
    assert (first["branch"], first["source"], first["payout_date"], first["type"]) == \
        ("Tallowood", "eBay", dt.date(2024, 10, 5), "Purchase")
    assert (first["gross_amount"], first["fee_amount"], first["net_amount"]) == \
        (D("1200.00"), D("-49.50"), D("1150.50"))
    assert by_desc["1-3"][0]["payout_date"] == dt.date(2068, 1, 1)
    fee = by_desc["--"][0]
    assert fee["payout_date"] == dt.date(1969, 1, 1) and fee["type"] == "Fee"
    assert (fee["gross_amount"], fee["fee_amount"], fee["net_amount"]) == (D("0.00"), D("-3.00"), D("-3.00"))
    assert len(by_desc["1-6"]) == 2 and by_desc["1-6"][0]["gross_amount"] is None
    assert by_desc["1-6"][0]["fee_amount"] is None
    bad = by_desc["1-7"][0]
    assert bad["payout_date"] is None and bad["net_amount"] == D("1.01")


def test_shopify_orders_join(spark, folder):
    f = "Harbourline_Shopify_Transactions_20241011.csv"
    folder("shopify_payouts", [
        (f, T0, "2024-10-05", "charge", "#H1", "10.00", "0.50", "9.50"),
        (f, T0, "2024-10-05 14:03:11 +1000", "refund", "#H2", "-5.00", "0", "-5.00"),
        (f, T0, "10/5/2024", "Charge", "#H3", "N/A", "0", "-1.00"),
        (f, T0, "5 October 2024", "adjustment", None, "N/A", "0", "-2.00"),
        (f, T0, None, "charge", "#H9", "1.00", "0", "1.00"),
    ], SHOPIFY)
    folder("shopify_orders", [
        ("Harbourline_shopify_orders.csv", "#H1", "10.00", "Ann"),
        ("Harbourline_shopify_orders.csv", "#H1", "10.00", "Ann again"),
        ("Harbourline_shopify_orders.csv", "#H1", None, None),
        ("Harbourline_shopify_orders.csv", None, "3.00", "Nobody"),
        ("Tallowood_shopify_orders.csv", "#H2", "5.00", "Other branch"),
    ], ORDERS)
    out = rows_of(L.normalize_shopify_payouts(spark, folder.path))
    names = sorted((r["description"] or "", r["customer_name"] or "") for r in out)
    assert names == [("", "Nobody"), ("#H1", "Ann"), ("#H1", "Ann again"), ("#H2", ""),
                     ("#H3", ""), ("#H9", "")]
    dates = {r["description"]: r["payout_date"] for r in out}
    assert dates["#H2"] == dt.date(2024, 10, 5) and dates["#H3"] == dt.date(2024, 10, 5)
    assert dates[None] is None
    h3 = next(r for r in out if r["description"] == "#H3")
    assert h3["type"] == "Fee" and h3["gross_amount"] == D("0.00")


def test_paypal_rows(spark, folder):
    f = "Tallowood_PayPal_Transactions_20241011.csv"
    folder("paypal_payouts", [
        (f, T0, "05/10/2024", "Sale", "Zoë", "1,000.00", "-30", "970.00", "0042"),
        (f, T0, "5/10/2024", "Withdraw money to bank account", "Me", "-9", "0", "-9", None),
        (f, T0, "5/10/2024", "withdraw money", "Me", "-9", "0", "-9", None),
        (f, T0, "5/10/2024", None, "X", "1", "0", "1", None),
    ], PAYPAL)
    out = rows_of(L.normalize_paypal_payouts(spark, folder.path))
    assert len(out) == 3
    sale = next(r for r in out if r["type"] == "Purchase")
    assert sale["description"] == "0042" and sale["payout_date"] == dt.date(2024, 10, 5)
    assert sale["fee_amount"] == D("-30.00")
    assert sorted(r["type"] for r in out) == ["Fee", "Fee", "Purchase"]


def test_missing_column_fails(spark, folder):
    folder("paypal_payouts", [("a_PayPal_x.csv", T0, "1/1/2024")],
           "file_name string, dropped_at timestamp_ntz, date string")
    with pytest.raises(ValueError, match="missing required columns"):
        L.normalize_paypal_payouts(spark, folder.path)


def test_gross_plus_fee_is_net(spark, sf001):
    df = L.normalize_all_feeds(spark, sf001)
    bad = df.where("gross_amount IS NOT NULL AND fee_amount IS NOT NULL AND net_amount IS NOT NULL "
                   "AND gross_amount + fee_amount <> net_amount")
    assert bad.count() == 0


def test_validate_counts_every_drop(spark, sf001):
    checks = L.validate_payout_drops(spark, sf001)
    assert checks.count() == checks.select("file_name").distinct().count()
    raw = sum(spark.read.parquet(f"{sf001}/{t}.parquet").select("file_name").distinct().count()
              for t in ("ebay_payouts", "shopify_payouts", "paypal_payouts"))
    assert checks.count() == raw
