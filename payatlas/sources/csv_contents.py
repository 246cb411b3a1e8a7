"""CSV files held as text, one table row for each whole file.

Every file is read by its own header line, so column order, further columns
and line ends don't matter.  An empty unquoted field is null, ``""`` is empty
text, and all other text stays as it is.  Quoted fields may hold line breaks,
so a file can't be split: Spark spreads the files over its tasks.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, StringType, StructField, StructType


def _lines(content: str | None) -> Iterator[list[str | None]]:
    csv.field_size_limit(sys.maxsize)
    lines = csv.reader(io.StringIO((content or "").removeprefix("\ufeff"), newline=""),
                       quoting=csv.QUOTE_NOTNULL)
    return (line for line in lines if line)


def csv_rows(files: DataFrame, headers: dict[str, str]) -> DataFrame:
    """The data rows of ``files``, whose text is in column ``content``.

    ``headers`` maps header names to column names.  Columns that a file lacks
    are null; the other columns of ``files`` are repeated on each row.
    """
    keys = [c for c in files.columns if c != "content"]
    schema = StructType([*files.select(*keys).schema.fields,
                         *(StructField(c, StringType()) for c in headers.values())])
    arrow = to_arrow_schema(schema)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                lines = _lines(file["content"])
                header = next(lines, [])
                places = [header.index(h) if h in header else sys.maxsize for h in headers]
                rows = list(lines)
                columns = [[file[k]] * len(rows) for k in keys]
                columns += [[row[at] if at < len(row) else None for row in rows] for at in places]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return files.select(*keys, "content").mapInArrow(read, schema)


def lacking_headers(files: DataFrame, required: Iterable[str]) -> DataFrame:
    """``files`` without their text, and whether each lacks a required header."""
    wanted = set(required)
    keys = [c for c in files.columns if c != "content"]
    schema = StructType([*files.select(*keys).schema.fields, StructField("lacking", BooleanType())])
    arrow = to_arrow_schema(schema)

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lacking = [not wanted <= set(next(_lines(text), [])) for text in batch.column("content").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k).cast(arrow.field(k).type) for k in keys), pa.array(lacking)], schema=arrow)

    return files.select(*keys, "content").mapInArrow(check, schema)


def require_headers(files: DataFrame, required: Iterable[str], what: str) -> DataFrame:
    """``files``; reading one without a required header fails with its name."""
    names = lacking_headers(files.select("file_name", "content"), required).where("lacking")
    if broken := [r["file_name"] for r in names.select("file_name").limit(10).collect()]:
        raise ValueError(f"{what} without its columns: {', '.join(map(str, broken))}")
    return files
