"""Two versions of a stored result, of which one is always complete.

A run writes into the version that is not current and then makes it current by one small
file.  A failed run leaves the last complete result readable.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

VERSIONS = ("a", "b")


def _place(spark: SparkSession, path: str) -> tuple:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, on any file system that Spark reads."""
    files, place = _place(spark, path)
    return bool(files.exists(place)) and bool(files.getFileStatus(place).isFile())


def read_number(spark: SparkSession, path: str) -> int:
    """Number stored by ``write_number``; 0 if there is none or its writing was cut short."""
    files, place = _place(spark, path)
    if not files.exists(place) or files.getFileStatus(place).getLen() < 8:
        return 0
    stream = files.open(place)
    try:
        return int(stream.readLong())
    finally:
        stream.close()


def write_number(spark: SparkSession, path: str, number: int) -> None:
    files, place = _place(spark, path)
    stream = files.create(place, True)
    stream.writeLong(number)
    stream.close()


def _numbers(spark: SparkSession, home: str) -> dict[str, int]:
    return {v: read_number(spark, f"{home}/{v}.complete") for v in VERSIONS}


def current_version(spark: SparkSession, home: str) -> str | None:
    """Folder of the last complete version below ``home``, or None."""
    numbers = _numbers(spark, home)
    last = max(VERSIONS, key=numbers.get)
    return f"{home}/{last}" if numbers[last] else None


def next_version(spark: SparkSession, home: str) -> str:
    """Folder for the next run to write; its old content may be overwritten."""
    return f"{home}/{min(VERSIONS, key=_numbers(spark, home).get)}"


def make_current(spark: SparkSession, version: str) -> None:
    """Declare a version complete; readers take it from now on."""
    write_number(spark, f"{version}.complete", max(_numbers(spark, version.rsplit("/", 1)[0]).values()) + 1)
