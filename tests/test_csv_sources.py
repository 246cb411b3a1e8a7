import glob
import os
import tempfile

from pyspark.sql import functions as F

from payatlas.plans import ledger as L
from payatlas.plans import refresh as R
from payatlas.sources.exports import read_export_csv, read_ledger_csv, read_orders_csv


def _write_csv_drops(spark, df, headers, out):
    """Write each drop as one CSV file named like the export, with its headers."""
    renamed = df.select("file_name", *[F.col(c).alias(h) for h, c in headers.items()])
    (renamed.repartition("file_name").write.mode("overwrite").partitionBy("file_name")
     .option("header", True).option("escape", '"').csv(out))
    files = []
    for folder in glob.glob(os.path.join(out, "file_name=*")):
        name = os.path.basename(folder)[len("file_name="):]
        part = glob.glob(os.path.join(folder, "part-*.csv"))[0]
        target = os.path.join(out, name)
        os.replace(part, target)
        files.append(target)
    return files


def test_exports_read_back_by_header(spark, sf001):
    out = tempfile.mkdtemp(prefix="csv-drops-")
    for profile in L.PROFILES.values():
        table = spark.read.parquet(f"{sf001}/{profile.table}.parquet")
        # Reverse the header order: reading must go by name, not position.
        headers = dict(reversed(list(profile.headers.items())))
        files = _write_csv_drops(spark, table, headers, os.path.join(out, profile.table))
        back = read_export_csv(spark, files, profile)
        cols = list(profile.headers.values())
        want = table.select("file_name", *cols)
        got = back.select("file_name", *cols)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_orders_and_ledger_files(spark, sf001):
    out = tempfile.mkdtemp(prefix="csv-orders-")
    orders = spark.read.parquet(f"{sf001}/shopify_orders.parquet")
    files = _write_csv_drops(spark, orders, L.ORDERS_HEADERS, out)
    back = read_orders_csv(spark, files)
    assert back.select("file_name", "name", "total", "billing_name").exceptAll(
        orders.select("file_name", "name", "total", "billing_name")).count() == 0

    ledger_dir = tempfile.mkdtemp(prefix="csv-ledger-")
    current = R.current_ledger(spark, sf001)
    R.write_ledger_csv(current, ledger_dir)
    files = glob.glob(os.path.join(ledger_dir, "*_Transactions.csv"))
    typed = R.typed_history(read_ledger_csv(spark, files))
    assert typed.exceptAll(current).count() == 0 and current.exceptAll(typed).count() == 0


def test_csv_inbox_stream_matches_batch(spark, sf001):
    from payatlas.streaming.drops import Inbox, NormalizedSink, normalize_stream
    run = tempfile.mkdtemp(prefix="csv-inbox-")
    for profile in L.PROFILES.values():
        table = spark.read.parquet(f"{sf001}/{profile.table}.parquet")
        _write_csv_drops(spark, table, profile.headers, os.path.join(run, "inbox", profile.table))
    inbox = Inbox(os.path.join(run, "inbox"), fmt="csv")
    sink = NormalizedSink(spark, os.path.join(run, "out"))
    feeds = spark.read.parquet(f"{sf001}/feeds.parquet")
    orders = spark.read.parquet(f"{sf001}/shopify_orders.parquet")
    normalize_stream(spark, inbox, feeds, orders, sink, os.path.join(run, "ckpt")).awaitTermination()
    got, want = sink.rows(), L.normalize_all_feeds(spark, sf001)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
