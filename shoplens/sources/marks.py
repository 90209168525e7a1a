"""Marks that tell a stopped run from a finished one.

A mark is a small text file beside what a run writes. It names the state of the
source files (paths, sizes, times), so work is only skipped while the source is
still the one it was done from.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    files, p = _open(spark, path)
    return files.exists(p)


def names_below(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if there is no such folder."""
    files, p = _open(spark, path)
    return sorted(s.getPath().getName() for s in files.listStatus(p)) if files.exists(p) else []


def source_state(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the paths, sizes and times of all files below ``paths``."""
    found = []
    for path in paths:
        files, p = _open(spark, path)
        listed = files.listFiles(p, True) if files.exists(p) else None
        while listed is not None and listed.hasNext():
            s = listed.next()
            found.append(f"{s.getPath()} {s.getLen()} {s.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()


def read_mark(spark: SparkSession, path: str) -> str | None:
    if not exists(spark, path):
        return None
    row = spark.read.text(path).first()
    return row.value if row else None


def write_mark(spark: SparkSession, path: str, text: str) -> None:
    files, p = _open(spark, path)
    out = files.create(p, True)
    out.write(bytearray(text.encode()))
    out.close()
