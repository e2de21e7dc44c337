"""The landing folder: which monthly files exist, and the newest one not after a month.

The month is chosen by file name only, from one listing of the folder; row
contents such as pickup dates play no part. Only the chosen month is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import MONTHLY_FILE_PATTERN


def list_landing(spark: SparkSession, root: str) -> DataFrame:
    """``(path, size_bytes, modified_at)`` for every file below ``root``, paths relative to it.

    Uses the ``binaryFile`` source with recursive lookup and selects only
    metadata columns, so file contents are never read. A dataset that Spark
    wrote as a folder of parts (``.../yellow_tripdata_2024-01.parquet/part-*``)
    is listed once under its folder name, with the parts' total size and
    latest modification, so it matches the monthly file name like a single
    file does.
    """
    base = root.rstrip("/")
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(base)
        .select("path", "length", "modificationTime")
    )
    prefix = base.lstrip("/")
    rel = F.regexp_extract(F.col("path"), r"^(?:file:)?/*" + _escape(prefix) + r"/(.*)$", 1)
    dataset = F.regexp_replace(rel, r"(\.parquet)/[^/]+$", "$1")
    return listing.groupBy(dataset.alias("path")).agg(
        F.sum("length").cast("long").alias("size_bytes"),
        F.max("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )


def _escape(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in r".^$*+?{}[]\|()" else ch)
    return "".join(out)


def monthly_files(listing: DataFrame, pattern: str = MONTHLY_FILE_PATTERN) -> DataFrame:
    """Listing rows whose whole path is a monthly file name, with ``file_month`` (``YYYY-MM``).

    The pattern is anchored: other folders, sub-folders, prefixes, suffixes,
    copies such as `` (1)``, other case and month 13 do not match.
    """
    month = F.regexp_extract(F.col("path"), pattern, 1)
    return listing.where(F.col("path").rlike(pattern)).withColumn("file_month", month)


def latest_month(listing: DataFrame, as_of: str, pattern: str = MONTHLY_FILE_PATTERN) -> str:
    """The newest monthly file's ``YYYY-MM`` not after ``as_of``, across gaps and year ends.

    One aggregate over the listing. Raises ``LookupError`` when no month
    qualifies.
    """
    if not _is_month(as_of):
        raise ValueError(f"as_of must be YYYY-MM, got {as_of!r}")
    files = monthly_files(listing, pattern)
    row = files.where(F.col("file_month") <= F.lit(as_of)).agg(F.max("file_month").alias("m")).first()
    if row is None or row["m"] is None:
        raise LookupError(f"no monthly file at or before {as_of}")
    return row["m"]


def _is_month(text: str) -> bool:
    return len(text) == 7 and text[4] == "-" and text[:4].isdigit() and text[5:].isdigit() and 1 <= int(text[5:]) <= 12


def scan_latest_month(trips: DataFrame, listing: DataFrame, as_of: str, month_col: str = "file_month",
                      pattern: str = MONTHLY_FILE_PATTERN) -> DataFrame:
    """Every record of the chosen month, all columns unchanged, repeats included.

    The month filter is an equality on the file-month column, which the
    Parquet scan receives as a pushed filter (and as partition pruning when
    the records are stored partitioned by month).
    """
    month = latest_month(listing, as_of, pattern)
    return trips.where(F.col(month_col) == F.lit(month))
