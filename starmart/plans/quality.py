"""Rule checks over raw trip records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import month_text
from starmart.operators.lookup import checked_small
from starmart.plans.reports import dedup_with_copies
from starmart.schemas import DROPOFF, PICKUP

RULES = [
    "null_pickup",
    "dropoff_before_pickup",
    "pickup_outside_file_month",
    "negative_fare",
    "unknown_pickup_zone",
    "unknown_dropoff_zone",
    "unlisted_rate_code",
    "unlisted_payment_type",
    "repeated_record",
]

# Rate codes and payment types of the data dictionary.
LISTED_RATE_CODES = [1, 2, 3, 4, 5, 6, 99]
LISTED_PAYMENT_TYPES = [0, 1, 2, 3, 4, 5, 6]


def _flagged(trips: DataFrame, zones: DataFrame) -> tuple[DataFrame, dict]:
    """Records joined to the zone ids (broadcast after a size check) and the row-rule conditions."""
    ids = checked_small(zones.select(F.col("LocationID").alias("__zid")).distinct())
    pu = ids.withColumnRenamed("__zid", "__pu")
    do = ids.withColumnRenamed("__zid", "__do")
    t = trips.join(pu, trips["PULocationID"] == pu["__pu"], "left").join(do, F.col("DOLocationID") == do["__do"], "left")
    p, d = F.col(PICKUP), F.col(DROPOFF)
    conds = {
        "null_pickup": p.isNull(),
        "dropoff_before_pickup": p.isNotNull() & d.isNotNull() & (d < p),
        "pickup_outside_file_month": p.isNotNull() & (month_text(p) != F.col("file_month")),
        "negative_fare": F.col("fare_amount") < 0,
        "unknown_pickup_zone": F.col("__pu").isNull(),
        "unknown_dropoff_zone": F.col("__do").isNull(),
        "unlisted_rate_code": F.col("RatecodeID").isNotNull() & ~F.col("RatecodeID").isin(LISTED_RATE_CODES),
        "unlisted_payment_type": F.col("payment_type").isNull() | ~F.col("payment_type").isin(LISTED_PAYMENT_TYPES),
    }
    return t, conds


def _rule_rows(counts: DataFrame, keys: list[str], rules: list[str]) -> DataFrame:
    """One row per rule from one row of per-rule counts (an unpivot, no join)."""
    pairs = F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).cast("long").alias("violations")) for n in rules])
    return counts.select(*keys, F.explode(pairs).alias("r")).select(*keys, "r.rule", "r.violations")


def validate_trip_records(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """``(rule, violations)`` for every rule, rules without violations included.

    Row rules are counted in one aggregate over the records joined to the
    zone ids; repeated records are the records minus the distinct trips, from
    the same aggregate as the deduplication.
    """
    t, conds = _flagged(trips, zones)
    row_counts = t.agg(*[F.count(F.when(c, F.lit(1))).alias(n) for n, c in conds.items()])
    stacked = _rule_rows(row_counts, [], list(conds))
    repeats = dedup_with_copies(trips).agg(F.sum(F.col("copies") - 1).cast("long").alias("violations"))
    repeats = repeats.select(F.lit("repeated_record").alias("rule"), F.coalesce("violations", F.lit(0)).cast("long").alias("violations"))
    return stacked.unionByName(repeats)


def vendor_data_quality(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per file month and vendor: records, and for every rule its violations and their share of the records.

    Copies share their file month and vendor, so repeated records per group
    come from the deduplication aggregate; the row rules from one grouped
    aggregate. Both sides are at most one row per (month, vendor) and rule.
    """
    keys = ["file_month", "VendorID"]
    t, conds = _flagged(trips, zones)
    per_group = t.groupBy(*keys).agg(F.count(F.lit(1)).alias("records"), *[F.count(F.when(c, F.lit(1))).alias(n) for n, c in conds.items()])
    rep = dedup_with_copies(trips).groupBy(*keys).agg(F.sum(F.col("copies") - 1).cast("long").alias("repeated_record"))
    both = per_group.join(rep, [per_group[k].eqNullSafe(rep[k]) for k in keys]).drop(*[rep[k] for k in keys])
    rows = _rule_rows(both.withColumn("__records", F.col("records")), [*keys, "__records"], [*conds, "repeated_record"])
    return rows.select(
        *keys,
        "rule",
        F.col("__records").alias("records"),
        "violations",
        (F.col("violations") / F.col("__records")).cast("double").alias("share"),
    )
