"""Keeping every month: a history fact table partitioned by file month.

Each month is loaded on its own terms (copies removed within the month, ids
0 to n-1 in landing order restarting every month) and written with dynamic
partition overwrite, so loading a month replaces only that month's partition
and reloading is idempotent. A re-delivered month is merged by rewriting only
its own partition. A backfill records each finished chunk of months in a
progress table, so a restarted run skips them.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.keys import dense_row_id, order_cuts
from starmart.operators.lookup import checked_small
from starmart.plans.star import survivors
from starmart.schemas import LEGACY_FILE_PATTERN, MONTHLY_FILE_PATTERN, ORDER_COL, TRIP_COLUMNS
from starmart.sources.landing import monthly_files
from starmart.sources.legacy import conform_legacy_trips
from starmart.storage import exists

HISTORY_COLUMNS = ["file_month", "trip_id", "src_pos", "pickup_location_id", "payment_type_id", "total_amount"]


def month_keyed(trips: DataFrame, cuts: list[int] | None = None) -> DataFrame:
    """Distinct trips of every month with ``trip_id`` numbered 0 to n-1 within the month."""
    if cuts is None:
        cuts = order_cuts(trips, ORDER_COL)
    return dense_row_id(survivors(trips), ORDER_COL, "trip_id", cuts, partition_cols=["file_month"])


def history_rows(keyed: DataFrame) -> DataFrame:
    """The history layout of month-keyed trips."""
    return keyed.select(
        "file_month",
        "trip_id",
        ORDER_COL,
        F.col("PULocationID").alias("pickup_location_id"),
        F.col("payment_type").alias("payment_type_id"),
        "total_amount",
    )


def write_months(rows: DataFrame, history_path: str) -> None:
    """Writes ``rows`` partitioned by ``file_month``, replacing only the months present."""
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_month")
        .parquet(history_path)
    )


def read_history(spark: SparkSession, history_path: str, columns: Sequence[str] = HISTORY_COLUMNS) -> DataFrame:
    """The history table with ``file_month`` back in its column position."""
    return spark.read.parquet(history_path).select(*columns)


def load_months(trips: DataFrame, history_path: str, months: Sequence[str] | None = None) -> None:
    """Loads the given months (all when ``None``) into the history.

    Months load independently, so any order, or a month loaded twice, gives
    the same table.
    """
    if months is not None:
        trips = trips.where(F.col("file_month").isin(list(months)))
    write_months(history_rows(month_keyed(trips)), history_path)


def merge_month(spark: SparkSession, history_path: str, delivered: DataFrame, month: str) -> DataFrame:
    """Merges a full re-delivery of ``month`` into the history by ``(file_month, trip_id)``.

    Rows present in both are updated, new ones inserted and rows no longer
    delivered deleted; only the month's own partition is rewritten. Returns
    ``(action, rows)`` counts of the merge, computed before the rewrite.
    """
    fresh = history_rows(month_keyed(delivered.where(F.col("file_month") == month)))
    old = read_history(spark, history_path).where(F.col("file_month") == month)
    o = old.select("trip_id", F.struct(*[c for c in HISTORY_COLUMNS if c != "trip_id"]).alias("o"))
    n = fresh.select("trip_id", F.struct(*[c for c in HISTORY_COLUMNS if c != "trip_id"]).alias("n"))
    classified = o.join(n, "trip_id", "full_outer").select(
        F.when(F.col("o").isNull(), F.lit("insert"))
        .when(F.col("n").isNull(), F.lit("delete"))
        .when(F.col("o") == F.col("n"), F.lit("unchanged"))
        .otherwise(F.lit("update"))
        .alias("action")
    )
    counts = classified.groupBy("action").agg(F.count(F.lit(1)).alias("rows")).collect()
    if any(r["action"] != "delete" for r in counts):
        write_months(fresh, history_path)
    else:
        # A month delivered empty has no partition to overwrite dynamically, so its own folder gets an empty file.
        fresh.drop("file_month").write.mode("overwrite").parquet(f"{history_path}/file_month={month}")
    return spark.createDataFrame([(r["action"], r["rows"]) for r in counts], "action string, rows bigint")


def backfill_months(listing: DataFrame) -> DataFrame:
    """``(file_month, layout)`` of every monthly file in the listing, ``layout`` current or legacy.

    A month listed in both folders is taken from the current layout.
    """
    cur = monthly_files(listing, MONTHLY_FILE_PATTERN).select("file_month", F.lit("current").alias("layout"))
    old = monthly_files(listing, LEGACY_FILE_PATTERN).select("file_month", F.lit("legacy").alias("layout"))
    old = old.join(cur.select("file_month"), "file_month", "left_anti")
    return cur.unionByName(old).distinct()


def backfill(
    spark: SparkSession,
    listing: DataFrame,
    trips: DataFrame,
    legacy: DataFrame,
    history_path: str,
    progress_path: str,
    quarantine_path: str | None = None,
    at_once: int = 4,
    stop_after: int | None = None,
) -> DataFrame:
    """Loads every listed month of both layouts into the history, resumable.

    Months already in the progress table are skipped. Each other month is
    conformed, deduplicated and keyed, written to its own partition
    (unreadable legacy rows go to ``quarantine_path``, also by month), and then
    recorded in the progress table with its counts. A stop between the write
    and the record only makes the next run rewrite that month. Months don't
    depend on each other, so ``at_once`` of them are loaded side by side.
    ``stop_after`` ends the run after that many months (to exercise a restart).
    Returns the progress table: ``(file_month, rows_read, rows_quarantined, trips_loaded)``.
    """
    months = [(r["file_month"], r["layout"]) for r in backfill_months(listing).orderBy("file_month").collect()]
    done = set()
    if exists(spark, progress_path):
        done = {r["file_month"] for r in spark.read.parquet(progress_path).select("file_month").collect()}

    def write(rows: DataFrame, path: str, month: str) -> str:
        folder = f"{path}/file_month={month}"
        rows.drop("file_month").write.mode("overwrite").parquet(folder)
        return folder

    def load(month: str, layout: str) -> None:
        delivered = (trips if layout == "current" else legacy).where(F.col("file_month") == month)
        data, quarantined = delivered, 0
        if layout == "legacy":
            data, quarantine = conform_legacy_trips(delivered)
            quarantined = quarantine.count()
            if quarantine_path is not None:
                write(quarantine, quarantine_path, month)
        keyed = month_keyed(data.select(*TRIP_COLUMNS)).select(*TRIP_COLUMNS[1:], "trip_id", ORDER_COL)
        loaded = spark.read.parquet(write(keyed, history_path, month)).count()
        counts = [(delivered.count(), quarantined, loaded)]
        write(spark.createDataFrame(counts, "rows_read long, rows_quarantined long, trips_loaded long").coalesce(1), progress_path, month)

    pending = [m for m in months if m[0] not in done][:stop_after]
    with ThreadPoolExecutor(at_once) as pool:
        list(pool.map(lambda m: load(*m), pending))
    if not exists(spark, progress_path):
        return None
    return spark.read.parquet(progress_path).select("file_month", "rows_read", "rows_quarantined", "trips_loaded")


def cumulative_zone_dim(current: DataFrame, legacy_conformed: DataFrame, zones: DataFrame) -> DataFrame:
    """Every zone id used by any record of either layout, with lookup names, first and last month and uses.

    Records are first reduced to ``(pickup, drop-off, month)`` counts, so the
    per-record explode runs over that small table; a record using one id in
    both roles counts once for it.
    """
    cols = ["PULocationID", "DOLocationID", "file_month"]
    uses = current.select(*cols).unionByName(legacy_conformed.select(*cols))
    pairs = uses.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    ids = pairs.select(
        F.explode(F.array_distinct(F.array("PULocationID", "DOLocationID"))).alias("location_id"), "file_month", "__n"
    ).where(F.col("location_id").isNotNull())
    g = ids.groupBy("location_id").agg(
        F.min("file_month").alias("first_file_month"),
        F.max("file_month").alias("last_file_month"),
        F.sum("__n").cast("long").alias("trips"),
    )
    z = checked_small(zones.select(F.col("LocationID").alias("__z"), F.col("Borough").alias("borough"), F.col("Zone").alias("zone")))
    out = g.join(z, g["location_id"] == z["__z"], "left")
    return out.select(F.col("location_id").cast("int"), "borough", "zone", "first_file_month", "last_file_month", "trips")
