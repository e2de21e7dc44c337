"""The trip star schema: five dimensions and one fact table from one keyed set of trips.

Records are deduplicated over every column but ``src_pos`` (earliest landed
copy wins), then numbered 0 to n-1 in landing order. ``datetime_dim`` and
``fact_table`` are projections of that keyed frame; the code and location
dimensions are built from the trips' observed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.codes import decode_codes
from starmart.operators.dedup import dedup_rows, shuffle_partitions
from starmart.operators.dimensions import code_dimension, datetime_dimension, lookup_dimension
from starmart.operators.facts import resolve_keys
from starmart.operators.keys import dense_row_id, order_cuts
from starmart.operators.lookup import checked_small
from starmart.schemas import DROPOFF, ORDER_COL, PAYMENT_TYPE_NAMES, PICKUP, RATE_CODE_NAMES

TRIP_ID = "trip_id"

FACT_COLUMNS = [
    "trip_id",
    "VendorID",
    "datetime_id",
    "rate_code_id",
    "store_and_fwd_flag",
    "pickup_location_id",
    "dropoff_location_id",
    "payment_type_id",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "Airport_fee",
]

# Foreign keys of the fact table: (trip column, fact column).
FOREIGN_KEYS = [
    ("RatecodeID", "rate_code_id"),
    ("PULocationID", "pickup_location_id"),
    ("DOLocationID", "dropoff_location_id"),
    ("payment_type", "payment_type_id"),
]


def survivors(trips: DataFrame) -> DataFrame:
    """Distinct trips: one row per set of copies, the earliest landed, columns unchanged."""
    return dedup_rows(trips, ORDER_COL, partitions=shuffle_partitions(trips))


def keyed_trips(trips: DataFrame, cuts: list[int] | None = None) -> DataFrame:
    """Distinct trips with ``trip_id``, the number of distinct trips landed before."""
    if cuts is None:
        cuts = order_cuts(trips, ORDER_COL)
    return dense_row_id(survivors(trips), ORDER_COL, TRIP_ID, cuts)


def trip_ids(trips: DataFrame) -> DataFrame:
    """``(src_pos, trip_id)`` of every distinct trip."""
    return keyed_trips(trips).select(ORDER_COL, TRIP_ID)


def datetime_dim(keyed: DataFrame) -> DataFrame:
    """Both timestamps with their calendar parts, one row per distinct trip, ``datetime_id = trip_id``."""
    return datetime_dimension(keyed, TRIP_ID, "datetime_id", [(PICKUP, "pickup"), (DROPOFF, "dropoff")])


def rate_code_dim(trips: DataFrame) -> DataFrame:
    """Observed rate codes with their labels."""
    return code_dimension(trips, "RatecodeID", RATE_CODE_NAMES, "rate_code_id", "rate_code_name")


def payment_type_dim(trips: DataFrame) -> DataFrame:
    """Observed payment types with their labels."""
    return code_dimension(trips, "payment_type", PAYMENT_TYPE_NAMES, "payment_type_id", "payment_type_name")


def pickup_location_dim(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Observed pickup zones with borough and zone name."""
    return lookup_dimension(
        trips,
        "PULocationID",
        zones,
        "LocationID",
        {"Borough": "pickup_location_borough", "Zone": "pickup_location_zone"},
        "pickup_location_id",
    )


def dropoff_location_dim(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Observed drop-off zones with borough and zone name."""
    return lookup_dimension(
        trips,
        "DOLocationID",
        zones,
        "LocationID",
        {"Borough": "dropoff_location_borough", "Zone": "dropoff_location_zone"},
        "dropoff_location_id",
    )


def fact_table(keyed: DataFrame, *others: str) -> DataFrame:
    """The fact table as a projection of the keyed trips, followed by ``others`` of their columns.

    Every dimension is derived from the same trips and is unique on its key,
    so joining to it would only copy the key; the projection gives the same
    rows without five joins.
    """
    return keyed.select(*[_fact_expr(c) for c in FACT_COLUMNS], *others)


def fact_table_joined(keyed: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The fact table through explicit joins to the dimensions (the long form of :func:`fact_table`).

    Kept for dimensions that come from elsewhere; with dimensions built from
    the same trips it equals :func:`fact_table`.
    """
    dt = dims["datetime_dim"].select("datetime_id")
    out = keyed.join(dt, keyed[TRIP_ID] == dt["datetime_id"], "left")
    out = resolve_keys(
        out,
        [
            ("RatecodeID", dims["rate_code_dim"], "rate_code_id"),
            ("PULocationID", dims["pickup_location_dim"], "pickup_location_id"),
            ("DOLocationID", dims["dropoff_location_dim"], "dropoff_location_id"),
            ("payment_type", dims["payment_type_dim"], "payment_type_id"),
        ],
    )
    return out.select(*FACT_COLUMNS)


def star_schema(trips: DataFrame, zones: DataFrame, keyed: DataFrame | None = None) -> dict[str, DataFrame]:
    """The six tables, in publishing order (dimensions first, fact last).

    Raises ``ValueError`` when the zone lookup repeats a ``LocationID``: a
    repeated key would multiply dimension rows. ``keyed`` may be given when
    the caller has already materialised the keyed trips.
    """
    zones_small = checked_small(zones, "LocationID", require_unique=True)
    if keyed is None:
        keyed = keyed_trips(trips)
    return {
        "datetime_dim": datetime_dim(keyed),
        "rate_code_dim": rate_code_dim(trips),
        "pickup_location_dim": pickup_location_dim(trips, zones_small),
        "dropoff_location_dim": dropoff_location_dim(trips, zones_small),
        "payment_type_dim": payment_type_dim(trips),
        "fact_table": fact_table(keyed),
    }


STAR_VIEW_COLUMNS = [
    "trip_id", "VendorID",
    "tpep_pickup_datetime", "pickup_hour", "pickup_day", "pickup_month", "pickup_year", "pickup_weekday",
    "tpep_dropoff_datetime", "dropoff_hour", "dropoff_day", "dropoff_month", "dropoff_year", "dropoff_weekday",
    "rate_code_id", "rate_code_name", "store_and_fwd_flag",
    "pickup_location_id", "pickup_location_borough", "pickup_location_zone",
    "dropoff_location_id", "dropoff_location_borough", "dropoff_location_zone",
    "payment_type_id", "payment_type_name",
    "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee",
]


def star_view(keyed: DataFrame, zones: DataFrame) -> DataFrame:
    """The fact table joined back to every dimension, null keys matching null.

    Every dimension is a function of the keyed trips and the lookup, so its
    attributes are taken where the dimension takes them: calendar parts and
    code labels are projections of ``keyed`` (``datetime_id = trip_id`` makes
    that join one-to-one), and zone names come from the size-checked lookup
    broadcast twice. No trip-sized join or shuffle is added, and the result
    equals joining the six built tables (the tests join them to check).
    """
    z = checked_small(zones, "LocationID", require_unique=True)
    labels = {
        "rate_code_name": decode_codes(F.col("RatecodeID"), RATE_CODE_NAMES),
        "payment_type_name": decode_codes(F.col("payment_type"), PAYMENT_TYPE_NAMES),
    }
    out = keyed.select(*[_fact_expr(c) for c in FACT_COLUMNS], *_datetime_exprs()[1:], *[e.alias(n) for n, e in labels.items()])
    for role in ("pickup", "dropoff"):
        key = f"{role}_location_id"
        attrs = z.select(
            F.col("LocationID").alias(f"__{role}"),
            F.col("Borough").alias(f"{role}_location_borough"),
            F.col("Zone").alias(f"{role}_location_zone"),
        )
        out = out.join(attrs, out[key] == attrs[f"__{role}"], "left").drop(f"__{role}")
    return out.select(*STAR_VIEW_COLUMNS)


def joined_star(tables: dict[str, DataFrame]) -> DataFrame:
    """The fact table joined to the five built tables, null keys matching null (the long form of :func:`star_view`)."""
    fact = tables["fact_table"]
    out = fact.join(tables["datetime_dim"], "datetime_id", "left")
    for name, key in [
        ("rate_code_dim", "rate_code_id"),
        ("pickup_location_dim", "pickup_location_id"),
        ("dropoff_location_dim", "dropoff_location_id"),
        ("payment_type_dim", "payment_type_id"),
    ]:
        renamed = tables[name].withColumnRenamed(key, f"__{key}")
        out = out.join(renamed, out[key].eqNullSafe(renamed[f"__{key}"]), "left").drop(f"__{key}")
    return out.select(*STAR_VIEW_COLUMNS)


def _datetime_exprs():
    from starmart.functions.calendar import calendar_parts

    exprs = [F.col(TRIP_ID).alias("datetime_id")]
    for ts_col, prefix in [(PICKUP, "pickup"), (DROPOFF, "dropoff")]:
        exprs.append(F.col(ts_col))
        exprs += [c.alias(n) for n, c in calendar_parts(ts_col, prefix).items()]
    return exprs


def _fact_expr(name: str):
    if name == "datetime_id":
        return F.col(TRIP_ID).alias(name)
    for src, dst in FOREIGN_KEYS:
        if dst == name:
            return F.col(src).alias(dst)
    return F.col(name)
