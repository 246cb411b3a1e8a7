"""Reading the input tables and keeping shared derived tables.

Input tables are Parquet files named ``{name}.parquet`` inside one folder.
Derived tables that several jobs share (decoded layers, the spatial join,
the gazetteer) are written once under the shared work folder, keyed by a
fingerprint of their inputs, and read back by every later job.  Writing
them also cuts the lineage, so a lost executor re-reads a table instead of
recomputing a spatial join.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from payatlas import storage
from payatlas.session import checkpoint_root, new_run_folder

# Bumped whenever the layout of shared tables changes.  The digest of the
# package's own source is added too, so a copy built by other code is never
# reused.
SHARED_TABLE_VERSION = "6"


def _code_digest() -> str:
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    digest = hashlib.sha256()
    for root, _dirs, files in sorted(os.walk(package)):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(root, name), "rb") as fh:
                    digest.update(fh.read())
    return digest.hexdigest()


CODE_DIGEST = _code_digest()


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table by name from a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))


def require_columns(df: DataFrame, columns: Iterable[str], what: str) -> None:
    """Fail loudly when an input lacks a column a job needs."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing required columns: {missing}")


def input_fingerprint(paths: Iterable[str], spark: SparkSession) -> str:
    """A digest of input paths and what they hold (file names, sizes, times)."""
    digest = hashlib.sha256((SHARED_TABLE_VERSION + CODE_DIGEST).encode())
    for path in sorted(paths):
        for line in [path, *storage.fingerprint_lines(spark, path)]:
            digest.update(line.encode())
    return digest.hexdigest()[:16]


def shared_table(spark: SparkSession, name: str, inputs: Iterable[str],
                 build: Callable[[], DataFrame],
                 partition_by: list[str] | None = None) -> DataFrame:
    """Build a derived table once per set of inputs and reuse it afterwards.

    ``inputs`` are the paths the table is derived from; their fingerprint
    names the stored copy, so changed inputs give a new copy.  The table is
    written to a folder of its own and then renamed, so two jobs building it
    at once never mix their files; the first to finish provides the table.
    """
    path = f"{checkpoint_root(spark)}/payatlas/shared/{name}-{input_fingerprint(inputs, spark)}"
    if not storage.exists(spark, f"{path}/_SUCCESS"):
        target = f"{path}.building-{uuid.uuid4().hex[:8]}"
        # Dynamic overwriting would leave out the mark of a complete write.
        writer = build().write.option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        if not storage.move(spark, target, path) and not storage.exists(spark, f"{path}/_SUCCESS"):
            raise RuntimeError(f"could not move {target} to {path}")
    return spark.read.parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result under the work folder and go on from there."""
    path = f"{new_run_folder(df.sparkSession, name)}/rows"
    df.write.option("partitionOverwriteMode", "static").parquet(path)
    return df.sparkSession.read.parquet(path)
