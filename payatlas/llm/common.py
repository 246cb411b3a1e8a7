"""Helpers shared by the text operators."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from payatlas.session import checkpoint_root

# A word of a lower-cased text: letters, digits and everything beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

# Texts handed to a function at once, so that its arrays stay small whatever
# the size of Spark's batches.
SLICE_BYTES = 4_000_000


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def plain_words(text: bytes | None) -> list[bytes]:
    """The lower-cased words of a UTF-8 text, punctuation left out."""
    return WORD.findall(text.lower()) if text else []


def cut_lineage(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to the shared checkpoint folder and go on from there."""
    context = frame.sparkSession.sparkContext
    root = checkpoint_root(frame.sparkSession)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return frame.checkpoint()


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    step = max(1, batch.num_rows * SLICE_BYTES // max(batch.nbytes, SLICE_BYTES))
    for at in range(0, batch.num_rows, step):
        yield batch.slice(at, step)


def map_partitions(frame: DataFrame, rows: Callable[[Iterator[list[list]]], Iterable[list[tuple]]],
                   schema: str) -> DataFrame:
    """Apply ``rows`` to each partition of the frame, inside Spark's tasks.

    ``rows`` gets slices of a partition, each as one list for every column of
    ``frame`` (strings as UTF-8 bytes).  It gives lists of tuples in the order
    of ``schema``; each list is sent on before the next is made.
    """
    result = frame.sparkSession.createDataFrame([], schema).schema
    arrow = to_arrow_schema(result)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = ([(c.cast(pa.binary()) if pa.types.is_string(c.type) else c).to_pylist() for c in part.columns]
                  for batch in batches for part in _slices(batch))
        for found in rows(slices):
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, type=f.type) for v, f in zip(zip(*found), arrow)], schema=arrow)

    return frame.mapInArrow(run, result)


def map_columns(frame: DataFrame, columns: Callable[..., Iterable[list]], schema: str) -> DataFrame:
    """Like ``map_rows``, for functions that give whole columns, as NumPy arrays or lists."""
    result = frame.sparkSession.createDataFrame([], schema).schema
    arrow = to_arrow_schema(result)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                given = [(c.cast(pa.binary()) if pa.types.is_string(c.type) else c).to_pylist() for c in part.columns]
                for found in columns(*given):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(v, type=f.type) for v, f in zip(found, arrow)], schema=arrow)

    return frame.mapInArrow(run, result)


def map_rows(frame: DataFrame, rows: Callable[..., Iterable[tuple]], schema: str) -> DataFrame:
    """Like ``map_partitions``, for functions that need one slice at a time."""
    return map_partitions(frame, lambda slices: (list(rows(*columns)) for columns in slices), schema)


def number_within(rows: DataFrame, key: str, order: list[str], name: str, chunks: int = 256) -> DataFrame:
    """Number the rows of each ``key`` from 0 without gaps, in column ``name``.

    A key may hold most of all rows: its rows are numbered in ``chunks``
    separate groups, each starting where the counts of those before it end.
    """
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(key, "_chunk").orderBy(*order)
    rows = rows.withColumn("_chunk", F.pmod(F.xxhash64(*order), F.lit(chunks)))
    starts = (rows.groupBy(key, "_chunk").agg(F.count("*").alias("_n"))
              .select(key, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    return (rows.withColumn("_inside", F.row_number().over(inside) - 1)
            .join(starts, [key, "_chunk"])
            .withColumn(name, F.col("_start") + F.col("_inside"))
            .drop("_chunk", "_inside", "_start"))


def joined_ids(ids: Column) -> Column:
    """Ids sorted as strings and joined by commas."""
    return F.array_join(F.array_sort(F.transform(ids, lambda x: x.cast("string"))), ",")


def keep_rows(frame: DataFrame, column: str, test: Callable[[list], list[bool]]) -> DataFrame:
    """The rows of ``frame`` whose text in ``column`` passes ``test``, unchanged."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                texts = part.column(column).cast(pa.binary()).to_pylist()
                yield part.filter(pa.array(test(texts), type=pa.bool_()))

    return frame.mapInArrow(run, frame.schema)
