"""Code-to-label lookups and missing-value tokens as JVM-side expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_codes(c: Column, labels: Mapping[int, str]) -> Column:
    """Label of a code from a literal map; unlisted and null codes give null.

    The map is a literal, so Catalyst folds it into the generated code and no
    join or broadcast is needed.
    """
    entries = []
    for code, label in sorted(labels.items()):
        entries += [F.lit(code).cast("long"), F.lit(label)]
    return F.try_element_at(F.create_map(*entries), c.cast("long"))


def null_tokens(c: Column, tokens: Iterable[str]) -> Column:
    """Null when the whole value is one of ``tokens`` (case-sensitive, untrimmed)."""
    return F.when(~c.isin(list(tokens)), c)
