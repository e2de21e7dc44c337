"""Mixes overlapping sources to target weights with a min-cost flow.

Documents that belong to the same sources are interchangeable for the mix, so
they are summed by membership pattern. A small flow network then routes each
pattern's words to the quotas of its sources: the first copy of a word costs
nothing, every further one costs more than the one before, so nothing repeats
while anything unused can fill a quota. At last documents are selected in an
order drawn from a seed until each pattern has given its share. Documents too
large for what is missing are passed over, so a long one doesn't end the search.

Only sums by pattern reach the driver. The network grows with the number of
patterns, not of documents.
"""

from __future__ import annotations

import heapq
import json
from collections import defaultdict
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import checkpoint_root

#: Steps of the seeded order in which the last document of a pattern is searched.
STEPS = 1 << 12
#: The last place in the seeded order.
END = (1 << 63) - 1


def quotas(sizes: dict, weights: dict, total: float, repeats: int) -> dict:
    """Shares ``total`` among sources by weight, none above ``repeats`` times its size.

    What a source cannot take is shared again among the others, by weight, until none is above.
    """
    out, free, left = {}, {s for s in sizes if weights[s] > 0}, float(total)
    while free:
        weight = sum(weights[s] for s in free)
        full = {s for s in free if left * weights[s] / weight > repeats * sizes[s]}
        if not full:
            return {s: 0.0 for s in sizes} | out | {s: left * weights[s] / weight for s in free}
        out |= {s: float(repeats * sizes[s]) for s in full}
        left -= sum(out[s] for s in full)
        free -= full
    return {s: 0.0 for s in sizes} | out


def route(supply: dict, demand: dict, repeats: int) -> dict:
    """Words for each (pattern, source): a flow of least repetition that meets the demand as far as it can.

    ``supply`` has the words of each pattern, a tuple of sources. The k-th
    use of a pattern's words costs k - 1. Each step sends flow along the
    cheapest path, which may take words back from a source that another
    pattern can serve instead.
    """
    room: dict = defaultdict(dict)  # remaining capacity from node to node
    cost: dict = defaultdict(dict)

    def arc(a, b, capacity, price):
        room[a][b], room[b][a] = capacity, 0
        cost[a][b], cost[b][a] = price, -price

    for p, words in supply.items():
        for k in range(repeats):
            arc("start", ("use", k, p), words, k)
            arc(("use", k, p), ("pattern", p), words, 0)
        for s in p:
            arc(("pattern", p), ("source", s), repeats * words, 0)
    for s, words in demand.items():
        arc(("source", s), "end", words, 0)

    potential: dict = defaultdict(int)
    while True:
        # Dijkstra on reduced costs, which stay at or above zero.
        best, came, tie, heap = {"start": 0}, {}, count(), []
        heapq.heappush(heap, (0, next(tie), "start"))
        while heap:
            far, _, a = heapq.heappop(heap)
            if far > best[a]:
                continue
            for b, capacity in room[a].items():
                away = far + cost[a][b] + potential[a] - potential[b]
                if capacity > 0 and away < best.get(b, float("inf")):
                    best[b], came[b] = away, a
                    heapq.heappush(heap, (away, next(tie), b))
        if "end" not in best:
            return {(p, s): room[("source", s)][("pattern", p)] for p in supply for s in p}
        for node in set(room) | set(best):
            potential[node] += min(best.get(node, best["end"]), best["end"])
        path, b = [], "end"
        while b != "start":
            path.append((came[b], b))
            b = came[b]
        flow = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= flow
            room[b][a] += flow


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def mix(docs: DataFrame, weights: list[float], repeats: int = 3, total: int | None = None, seed: int = 0,
        sources: str = "sources", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, sources, size, source_size, target, copies and taken.

    ``sources`` is an array of the sources a document belongs to; null, as an
    element, is a source too, and a null or empty array counts as [null]. The
    sources, in code point order with null last, have the ``weights`` in turn,
    repeating, and share ``total`` words (default: all there are; see
    :func:`quotas`). size is the number of words, runs of anything but ASCII
    white space; a null text has none. copies says how often the mix takes the
    document, at most ``repeats`` times, and taken is size times copies; the
    words taken for a source come within one document of its target.
    source_size and target are arrays with a value for each of the sources.
    Equal ids are told apart by their size only, so repeated rows are taken
    alike. No rows give none.
    """
    checkpoint_root(docs.sparkSession)
    member = F.array_sort(F.array_distinct(F.col(sources)))
    member = F.when(F.size(F.coalesce(sources, F.array().cast("array<string>"))) > 0, member).otherwise(F.array(F.lit(None).cast("string")))
    sized = docs.select(F.col(doc_id).alias("doc_id"), F.to_json(member, {"ignoreNullFields": "false"}).alias("key"), word_count(F.col(text)).alias("size"))
    # Repeated rows are one unit, as they are taken alike.
    sized = sized.groupBy("doc_id", "key", "size").agg(F.count("*").cast("int").alias("rows"))
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    sized = sized.select("*", order.alias("order"), (F.col("size") * F.col("rows")).alias("words")).checkpoint()

    keys = {tuple(json.loads(r["key"])): r for r in sized.groupBy("key").agg(F.sum("words").alias("words")).collect()}
    supply = {p: r["words"] for p, r in keys.items()}
    names = sorted({s for p in supply for s in p}, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    sizes = {s: sum(n for p, n in supply.items() if s in p) for s in names}
    target = quotas(sizes, weight, sum(supply.values()) if total is None else total, repeats)
    flow = route(supply, {s: round(t) for s, t in target.items()}, repeats)

    # Every document of a pattern is taken `copies` times, some once more until `more` words are reached.
    shares = {p: divmod(sum(flow[p, s] for s in p), n) if n else (0, 0) for p, n in supply.items()}
    again = _select(sized, {keys[p]["key"]: more for p, (_, more) in shares.items()})
    plan = [(keys[p]["key"], list(p), copies, [target[s] for s in p], [sizes[s] for s in p], again[keys[p]["key"]]) for p, (copies, _) in shares.items()]
    plan = docs.sparkSession.createDataFrame(
        plan, f"key string, sources array<string>, copies long, target array<double>, source_size array<long>, spans {SPANS}"
    )
    chosen = sized.join(plan.hint("broadcast"), "key")  # one row per pattern
    chosen = chosen.withColumn("copies", F.col("copies") + F.expr(SELECTED).cast("long")).withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
    taken = F.col("size") * F.col("copies")
    return chosen.select("doc_id", "sources", "size", "source_size", "target", "copies", taken.alias("taken"))


#: Documents of at most so many words in a part of the seeded order.
SPANS = "array<struct<most: long, first: long, last: long>>"
SELECTED = "exists(spans, s -> words <= s.most AND order BETWEEN s.first AND s.last)"


def _select(sized: DataFrame, goals: dict[str, int]) -> dict[str, list[tuple[int, int, int]]]:
    """The spans of each pattern whose documents together come close to its goal, so that no other document brings it closer.

    The first pass takes documents in the seeded order until one is larger
    than what is missing. Each further pass does so among the unused documents of at
    most half of what is missing. The one that ends a pass is larger than what is then
    missing, so that halves at least, and the passes are few. When no such document is left,
    at most one still fits and one more may exceed the goal by less than was missing.
    """
    missing, spans = dict(goals), {key: [] for key in goals}

    def unused(most: dict[str, int]) -> DataFrame:
        rows = [(key, missing[key], n, spans[key]) for key, n in most.items()]
        state = sized.sparkSession.createDataFrame(rows, f"key string, missing long, most long, spans {SPANS}")
        left = sized.select("key", "order", "words").join(state.hint("broadcast"), "key")
        return left.where(f"words > 0 AND words <= most AND NOT {SELECTED}").drop("spans")

    most = {key: n for key, n in missing.items() if n > 0}
    while most:
        ended = _ends(unused(most))
        for key, (last, words) in ended.items():
            spans[key].append((most[key], -END - 1, last))
            missing[key] -= words
        most = {key: missing[key] // 2 for key, (last, words) in ended.items() if last < END and words and missing[key] > 1}
    for _ in range(2):
        near = {key: 2 * n - 1 for key, n in missing.items() if n > 0}
        if near:
            fit = F.min(F.struct(F.abs(F.col("words") - F.col("missing")), "order", "words")).alias("fit")
            for r in unused(near).groupBy("key").agg(fit).collect():
                spans[r["key"]].append((r["fit"]["words"], r["fit"]["order"], r["fit"]["order"]))
                missing[r["key"]] -= r["fit"]["words"]
    return spans


def _ends(left: DataFrame) -> dict[str, tuple[int, int]]:
    """For each key, the last place in the order up to which all words of ``left`` fit into ``missing``, and these words."""
    left = left.withColumn("step", F.expr(f"shiftright(order, {64 - STEPS.bit_length() + 1})"))
    steps = left.groupBy("key", "step").agg(F.sum("words").alias("words"), F.first("missing").alias("missing"))
    upto = F.sum("words").over(Window.partitionBy("key").orderBy("step"))
    full = F.when(F.col("upto") > F.col("missing"), F.struct("step", (F.col("upto") - F.col("words")).alias("before")))
    steps = steps.withColumn("upto", upto).groupBy("key").agg(F.sum("words").alias("words"), F.min(full).alias("full")).collect()
    out = {r["key"]: (END, r["words"]) for r in steps if r["full"] is None}
    edges = [(r["key"], *r["full"]) for r in steps if r["full"] is not None]
    if edges:
        # Only the step in which the words exceed what is missing is put in order.
        edge = left.join(left.sparkSession.createDataFrame(edges, "key string, step long, before long").hint("broadcast"), ["key", "step"])
        edge = edge.withColumn("upto", F.col("before") + F.sum("words").over(Window.partitionBy("key").orderBy("order")))
        over = F.col("upto") > F.col("missing")
        ends = edge.groupBy("key").agg(F.min(F.when(over, F.col("order"))).alias("end"), F.max(F.when(~over, F.col("upto"))).alias("words"),
                                       F.first("before").alias("before"))
        out |= {r["key"]: (r["end"] - 1, r["before"] if r["words"] is None else r["words"]) for r in ends.collect()}
    return out


def repeat_documents(docs: DataFrame, mixed: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it. ``mixed`` is what :func:`mix` gave for the same rows."""
    copies = mixed.select(F.col("doc_id").alias("__id"), F.col("size").alias("__size"), F.col("copies").cast("int").alias("__copies"))
    copies = copies.where("__copies > 0").distinct()
    same = docs[doc_id].eqNullSafe(copies["__id"]) & (word_count(docs[text]) == copies["__size"])
    joined = docs.join(copies, same)
    return joined.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(docs.columns)
