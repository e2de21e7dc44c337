"""Replacing tables on any storage Spark writes to.

A target is either a path (``format`` plus ``save``), a catalog table name
(``saveAsTable``) or a JDBC table (``format="jdbc"`` with ``url`` and
``dbtable`` options). Every write replaces rows and schema; nothing appends.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def stage_snapshot(df: DataFrame, location: str) -> str:
    """Writes ``df`` as Parquet at ``location``, replacing any earlier snapshot whole.

    The folder is created when absent. The landing-order column travels as
    an ordinary column, so order survives any later re-partitioning.
    """
    df.write.mode("overwrite").parquet(location)
    return location


def replace_table(df: DataFrame, target: str, fmt: str = "parquet", options: Mapping[str, str] | None = None) -> None:
    """Replaces the rows and schema of ``target`` with ``df``.

    ``target`` is a catalog table name when it looks like ``[db.]name`` and
    ``fmt`` is not ``jdbc``; a JDBC table when ``fmt == "jdbc"`` (``target``
    is then the ``dbtable``); otherwise a path.
    """
    w = df.write.format(fmt).options(**dict(options or {})).mode("overwrite")
    if fmt == "jdbc":
        w.option("dbtable", target).option("truncate", "false").save()
    elif _NAME.match(target):
        w.saveAsTable(target)
    else:
        w.save(target)


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def publish_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    namespace: str,
    location: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Publishes ``tables`` (name -> frame, in order) into ``namespace`` and reports row counts.

    The namespace is created when absent. Every publication writes its tables
    whole under names of their own; only when all of them are written is each
    published name, a view, pointed at its new table, in the given order. One
    change in the catalog does that, so a stop at any moment leaves every name readable. Names
    not in ``tables`` are untouched, and earlier tables stay until someone
    removes them. Returns ``(table_name, row_count)`` counted by reading each
    published name back.
    """
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`{loc}")
    run = uuid.uuid4().hex[:12]
    for name, df in tables.items():
        df.write.format(fmt).saveAsTable(f"{namespace}.{name}__{run}")
    for name in tables:
        final, written = _quote(f"{namespace}.{name}"), _quote(f"{namespace}.{name}__{run}")
        if spark.catalog.tableExists(f"{namespace}.{name}") and spark.catalog.getTable(f"{namespace}.{name}").tableType != "VIEW":
            # A table that was not published this way makes room once and is kept.
            spark.sql(f"ALTER TABLE {final} RENAME TO {_quote(f'{namespace}.{name}__before_{run}')}")
        spark.sql(f"CREATE OR REPLACE VIEW {final} AS SELECT * FROM {written}")
    return published_counts(spark, namespace, list(tables))


def published_counts(spark: SparkSession, namespace: str, names: list[str]) -> DataFrame:
    """``(table_name, row_count)`` of the named tables, read back from the namespace."""
    out = None
    for name in names:
        c = spark.table(f"{namespace}.{name}").agg(F.count(F.lit(1)).alias("row_count"))
        c = c.select(F.lit(name).alias("table_name"), F.col("row_count"))
        out = c if out is None else out.unionByName(c)
    return out
