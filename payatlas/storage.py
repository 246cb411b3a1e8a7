"""Files and folders in any storage that Spark reaches.

Everything goes through Hadoop's ``FileSystem``, so a local path, ``hdfs://``
and an object store behave alike, and a path without a scheme means the
cluster's default storage, as it does for Spark's own readers.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession


class Entry(NamedTuple):
    name: str
    path: str
    is_folder: bool
    size: int
    modified_ms: int


def _open(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    system, target = _open(spark, path)
    return system.exists(target)


def entries(spark: SparkSession, folder: str) -> list[Entry]:
    """What lies in ``folder``, by name; nothing if there is no such folder."""
    system, target = _open(spark, folder)
    if not system.exists(target):
        return []
    found = [Entry(s.getPath().getName(), s.getPath().toString(), s.isDirectory(), s.getLen(),
                   s.getModificationTime()) for s in system.listStatus(target)]
    return sorted(found)


def make_folder(spark: SparkSession, folder: str) -> None:
    system, target = _open(spark, folder)
    system.mkdirs(target)


def direct_address(spark: SparkSession, folder: str) -> str:
    """Where an existing ``folder`` lies, for readers that know neither mounts nor the default storage."""
    system, target = _open(spark, folder)
    return system.resolvePath(target).toString()


def move(spark: SparkSession, source: str, target: str) -> bool:
    """Rename ``source``; False if the target is taken or the source is gone."""
    system, old = _open(spark, source)
    new = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    return not system.exists(new) and system.rename(old, new)


def join_files(spark: SparkSession, head: str, parts: list[str], target: str) -> None:
    """Write ``head`` and the bytes of all ``parts``, in order, as the new file ``target``.

    Bytes pass through a small buffer.  The file gets its name once it is complete.
    """
    draft = f"{target}.{uuid.uuid4().hex[:8]}"
    system, unfinished = _open(spark, draft)
    out = system.create(unfinished, False)
    try:
        out.write(head.encode())
        for part in parts:
            source = _open(spark, part)
            given = source[0].open(source[1])
            try:
                spark.sparkContext._jvm.org.apache.hadoop.io.IOUtils.copyBytes(given, out, 1 << 20, False)
            finally:
                given.close()
    finally:
        out.close()
    if not move(spark, draft, target):
        raise RuntimeError(f"{target} exists already")


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Every file at or below ``path`` that Spark would read."""
    system, target = _open(spark, path)
    if not system.exists(target):
        raise FileNotFoundError(path)
    found = []
    for entry in entries(spark, path):
        if not entry.name.startswith(("_", ".")):
            found += data_files(spark, entry.path) if entry.is_folder else [entry.path]
    return found


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file in UTF-8, without its line end."""
    system, target = _open(spark, path)
    java = spark.sparkContext._jvm.java
    reader = java.io.BufferedReader(java.io.InputStreamReader(system.open(target), "UTF-8"))
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


def fingerprint_lines(spark: SparkSession, path: str) -> list[str]:
    """Name, size and time of every file at or below ``path``."""
    lines = []
    for entry in entries(spark, path):
        if entry.is_folder:
            lines += fingerprint_lines(spark, entry.path)
        else:
            lines.append(f"{entry.path}:{entry.size}:{entry.modified_ms}")
    return lines
