"""The zone lookup, with missing-value tokens turned into nulls."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.codes import null_tokens
from starmart.schemas import NA_TOKENS, ZONE_SCHEMA


def scan_zone_lookup(zones: DataFrame, tokens: Iterable[str] = NA_TOKENS, schema: T.StructType = ZONE_SCHEMA) -> DataFrame:
    """Typed lookup columns; a text value that is exactly a token becomes null.

    The comparison is case-sensitive and does not trim, so `` NA `` and ``NV``
    are kept while ``NA`` and ``N/A`` become null.
    """
    tokens = list(tokens)
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if isinstance(f.dataType, T.StringType):
            c = null_tokens(c, tokens)
        cols.append(c.alias(f.name))
    return zones.select(*cols)


def scan_csv_lookup(spark: SparkSession, path: str, schema: T.StructType = ZONE_SCHEMA,
                    tokens: Iterable[str] = NA_TOKENS) -> DataFrame:
    """The lookup as shipped in quoted CSV with a header, typed and token-nulled.

    Text is read verbatim (no null value, no trimming) and the token list is
    applied afterwards, because the CSV reader's ``nullValue`` takes one token.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(text_schema)
        .csv(path)
    )
    return scan_zone_lookup(raw, tokens, schema)
