"""Typed reading of the monthly trip files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.timestamps import parse_wallclock_text
from starmart.operators.lookup import checked_small
from starmart.schemas import ORDER_COL, TRIP_SCHEMA

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def conform_to_schema(df: DataFrame, schema: T.StructType = TRIP_SCHEMA) -> DataFrame:
    """Columns of ``schema`` in its order, names matched without regard to case.

    Each column is cast to its declared type and written with the declared
    spelling (``airport_fee`` becomes ``Airport_fee``); a floating column
    declared integral has NaN read as null, and timestamp text is read
    strictly (empty is no value, unreadable text fails). A declared column the
    input lacks is added as null; input columns the schema does not list are
    kept after the declared ones, since they still tell records apart.
    """
    by_lower = {c.lower(): c for c in df.columns}
    types = {f.name: f.dataType for f in df.schema.fields}
    declared = {f.name.lower() for f in schema.fields}
    cols = []
    for f in schema.fields:
        src = by_lower.get(f.name.lower())
        c = F.col(f"`{src}`") if src is not None else F.lit(None)
        if src is not None and isinstance(types[src], (T.FloatType, T.DoubleType)) and isinstance(f.dataType, _INTEGRAL):
            # A count or code that arrives as a floating value: NaN means "not sent".
            c = F.nanvl(c, F.lit(None).cast(types[src]))
        if src is not None and isinstance(types[src], T.StringType) and isinstance(f.dataType, T.TimestampNTZType):
            c = _strict_timestamp(c)
        cols.append(c.cast(f.dataType).alias(f.name))
    extras = [F.col(f"`{c}`") for c in df.columns if c.lower() not in declared]
    return df.select(*cols, *extras)


def _strict_timestamp(c: Column) -> Column:
    """Timestamp text read as wall-clock time: empty text is no value, unreadable text fails the job."""
    text = F.nullif(c, F.lit(""))
    ts = parse_wallclock_text(text)
    return F.when(text.isNull(), F.lit(None).cast("timestamp_ntz")).when(ts.isNotNull(), ts).otherwise(
        F.raise_error(F.concat(F.lit("unreadable timestamp text: "), text))
    )


def _place() -> list[Column]:
    return [F.col("_metadata.file_path").alias("__path"), F.col("_metadata.row_index").alias("__row")]


def with_landing_order(df: DataFrame, order_col: str = ORDER_COL) -> DataFrame:
    """Adds ``order_col`` from the position of each row in its file, when absent.

    Positions run from 0 without gaps, through the files in order of their
    paths. Where a file starts follows from the row counts of those before it,
    one number per file.
    """
    if order_col in df.columns:
        return df
    row = F.col("_metadata.row_index")
    if len(df.inputFiles()) == 1:
        return df.select(row.alias(order_col), "*")
    return _number_through_files(df.select("*", *_place()), order_col)


def _number_through_files(df: DataFrame, order_col: str) -> DataFrame:
    """Replaces the ``__path`` and ``__row`` of each record by its position among the records of all files."""
    counts = df.groupBy("__path").agg((F.max("__row") + 1).alias("__n"))
    before = Window.orderBy("__path").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("__path", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    rest = [F.col(f"`{c}`") for c in df.columns if c not in ("__path", "__row", order_col)]
    return df.join(checked_small(starts), "__path").select((F.col("__start") + F.col("__row")).alias(order_col), *rest)


def _by_layout(spark: SparkSession, path: str) -> list[DataFrame]:
    """The files at ``path`` in as few frames as their layouts allow: one, unless a column differs in type."""
    one = spark.read.parquet(path)
    files = one.inputFiles()
    if len(files) == 1:
        return [one]
    try:
        return [spark.read.option("mergeSchema", True).parquet(path)]
    except Exception as error:  # Spark has no Python class of its own for this failure
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
    layouts: dict[str, list[str]] = {}
    for file in sorted(files):
        layouts.setdefault(spark.read.parquet(file).schema.json(), []).append(file)
    return [spark.read.parquet(*same) for same in layouts.values()]


def scan_trip_records(spark: SparkSession, path: str, schema: T.StructType = TRIP_SCHEMA) -> DataFrame:
    """Every row and column of the trip files at ``path``, typed as ``schema``.

    Repeats and nulls are kept. Landing order is taken from the ``src_pos``
    column when the files carry it, else from the file and row position. Files
    of one folder may differ in their columns and types; a column that only some have is
    null for the others.
    """
    frames = _by_layout(spark, path)
    if len(frames) == 1:
        raw = frames[0]
        has_order = any(c.lower() == ORDER_COL for c in raw.columns)
        return conform_to_schema(raw if has_order else with_landing_order(raw), schema)
    has_order = all(any(c.lower() == ORDER_COL for c in raw.columns) for raw in frames)
    typed = [conform_to_schema(raw if has_order else raw.select("*", *_place()), schema) for raw in frames]
    records = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), typed)
    return records if has_order else _number_through_files(records, ORDER_COL)
