"""Small text files and folders on the file system that holds the tables."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names in ``folder``; none if it doesn't exist."""
    fs, p = _at(spark, folder)
    return sorted(f.getPath().getName() for f in fs.listStatus(p)) if fs.exists(p) else []


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _at(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new file that appears whole or not at all; fails if it exists."""
    fs, p = _at(spark, path)
    if fs.exists(p):
        raise FileExistsError(f"{path} was written meanwhile: one writer at a time")
    draft = spark._jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.draft")
    stream = fs.create(draft, True)
    stream.write(bytearray(text.encode()))
    stream.close()
    if not fs.rename(draft, p):
        raise OSError(f"could not write {path}")


def remove(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the caller made."""
    fs, p = _at(spark, path)
    fs.delete(p, True)
