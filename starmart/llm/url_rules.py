"""Allow and block rules for URLs, matched by hashed host and path expressions.

A rule names a host and a path: it holds for the host and its subdomains where
the URL's path starts with the rule's. Every distinct URL is expanded into the
expressions that could be rules, its host's suffixes combined with its path's
prefixes. A join on the first 32 bits of their SHA-256 digests finds the few
candidates, the whole digest confirms them, and the longest rule wins.

Rules are never copied to the tasks unless Spark finds them small enough. Pages
under one URL are judged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _until(text: Column, marks: str) -> Column:
    return F.regexp_extract(text, f"^[^{marks}]*", 0)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL as columns, both empty if it is null or has no ``://``.

    The host is what stands between the first ``://`` and the next ``/``,
    ``?`` or ``#``, with A to Z in lower case; the path goes on up to ``?`` or ``#``.
    """
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = _until(rest, "/?#")
    path = _until(F.substr(rest, F.length(host) + 1), "?#")
    return F.translate(host, UPPER, LOWER), path


def _digest(host: Column, path: Column) -> Column:
    # Neither part holds a line feed that the other could be confused with: hosts end before "/".
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def _short(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """``pages`` with the columns host, path, rule and verdict added.

    ``rules`` has host, path and verdict. The longest rule (host and path
    together) that fits a URL decides, of equally long ones the one with the
    longer host, and "block" before "allow" if a rule is listed with both. A
    URL that no rule fits has a null rule and the ``default`` verdict; so has
    one that is null or has no ``://``. Rules with a null part are ignored.
    Repeated rows stay. Columns of ``pages`` named like an added one are replaced.
    """
    listed = rules.where("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL")
    listed = listed.select(F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict").distinct()
    listed = listed.select(
        _digest(F.col("host"), F.col("path")).alias("rule_digest"),
        F.struct(
            (F.length("host") + F.length("path")).alias("size"), F.length("host").alias("host_size"),
            (F.col("verdict") == "block").alias("blocks"), F.concat("host", "path").alias("rule"), "verdict",
        ).alias("best"),
        F.length("path").alias("n"), F.col("path").endswith("/").alias("whole"),
    ).withColumn("short", _short(F.col("rule_digest")))
    # A rule that ends within a path segment can only be met at its own length; there are few different lengths.
    lengths = listed.where("NOT whole").agg(F.coalesce(F.collect_set("n"), F.array().cast("array<int>")).alias("n")).select("n").scalar()

    host, path = host_and_path(F.col("url"))
    urls = pages.select(F.col(url).alias("url")).where("url IS NOT NULL").distinct()
    urls = urls.select("url", host.alias("host"), path.alias("path")).where("host <> ''").withColumn("lengths", lengths)
    urls = urls.withColumn("labels", F.explode(F.expr("sequence(1, size(split(host, '[.]')))")))
    urls = urls.withColumn("suffix", F.expr("substring_index(host, '.', -labels)"))
    # Prefixes up to every slash, then those as long as a rule that ends elsewhere.
    prefixes = F.array_union(
        F.expr("transform(filter(sequence(0, size(split(path, '/')) - 1), n -> n > 0), n -> concat(substring_index(path, '/', n), '/'))"),
        F.expr("transform(filter(lengths, n -> n <= length(path)), n -> substr(path, 1, n))"),
    )
    expressions = urls.select("url", "suffix", F.explode(prefixes).alias("prefix"))
    expressions = expressions.withColumn("digest", _digest(F.col("suffix"), F.col("prefix")))
    found = expressions.select("url", "digest", _short(F.col("digest")).alias("short")).join(listed, "short")
    best = found.where("digest = rule_digest").groupBy("url").agg(F.max("best").alias("best"))
    best = best.select(F.col("url").alias("__url"), "best.rule", "best.verdict")

    kept = pages.drop("host", "path", "rule", "verdict")
    host, path = host_and_path(F.col(url))
    judged = kept.join(best, kept[url] == best["__url"], "left").drop("__url")
    return judged.select(
        *kept.columns, F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"),
        "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"),
    )
