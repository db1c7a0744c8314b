"""Files and folders in any Hadoop file system, and tables replaced as a whole.

A job that runs again on the same folder never deletes what an earlier run wrote.  It
writes its tables to a new folder inside and then adds a small marker that names it; the
newest marker tells readers which tables are current.  A run that stops half-way leaves
the earlier tables in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as its object."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file holding ``text``; it appears whole or not at all."""
    fs, p = file_system(spark, path)
    unfinished = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p.getParent(), f"_{p.getName()}.{uuid.uuid4().hex}")
    out = fs.create(unfinished, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(unfinished, p):
        raise FileExistsError(f"another run wrote {path} first")


def read_marker(spark: SparkSession, path: str) -> str:
    fs, p = file_system(spark, path)
    stream = fs.open(p)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
    )
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = file_system(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def _published(spark: SparkSession, folder: str) -> list[str]:
    """Markers of finished runs, oldest first."""
    return [n for n in list_children(spark, f"{folder}/_published") if n.isdigit()]


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """A new folder for one run's tables.  They become the current tables of ``folder``
    when the block ends without an error."""
    folder = folder.rstrip("/")
    name = f"tables-{uuid.uuid4().hex}"
    yield f"{folder}/{name}"
    last = _published(spark, folder)[-1:]
    write_marker(spark, f"{folder}/_published/{int(last[0]) + 1 if last else 1:012d}", name)


def current_tables(spark: SparkSession, folder: str) -> str:
    """Where the current tables of ``folder`` are; the folder itself if it holds its
    tables directly."""
    folder = folder.rstrip("/")
    last = _published(spark, folder)[-1:]
    return f"{folder}/{read_marker(spark, f'{folder}/_published/{last[0]}')}" if last else folder
