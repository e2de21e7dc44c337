"""Groups spelling variants: words that differ from a far more frequent one by a single character.

The words form a trie, stored as a table of edges. States (word, position,
node, edits) walk it from level to level by joining that table; each step
consumes an edge's label exactly or with the one edit allowed. A state that ends
a word after one edit has found a neighbour.

A single edit leaves either the first or the last half of a word as it is. So
the walk starts at the node of the word's first half, and a second walk over the
reversed words at the node of its last half. That skips the upper levels, where
a node has words in the thousands. An edge that leads to one word only carries
the rest of it, and edges far down are longer, so a very long word takes few
steps too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import checkpoint_root

#: Depths at which the trie has nodes: each up to 32, then doubling up to the longest text possible.
DEPTHS = [*range(32), *(1 << i for i in range(5, 31))]


def count_words(words: DataFrame, word: str = "word", shortest: int = 6, least: int = 5) -> DataFrame:
    """word and n for all values of at least ``shortest`` characters that occur at least ``least`` times. Nulls don't count."""
    counted = words.select(F.col(word).alias("word")).where(F.length("word") >= shortest)
    return counted.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)


def _node_at(depth: Column) -> Column:
    """The deepest level with nodes that is not below ``depth``."""
    power = F.length(F.bin(depth.cast("long"))) - 1
    return F.when(depth < 32, depth.cast("int")).otherwise(F.call_function("shiftleft", F.lit(1), power))


def _letter(letter: Column) -> Column:
    """One of 64 bits for a letter."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(letter) % 64)


def _both_ways(words: DataFrame) -> DataFrame:
    """Every word as it is and reversed, with a mark in front that keeps the two tries apart."""
    return words.select(F.explode(F.array(F.concat(F.lit(">"), "word"), F.concat(F.lit("<"), F.reverse("word")))).alias("word"))


def trie_edges(words: DataFrame) -> DataFrame:
    """node (a prefix), label, ends (whether a word ends with the label), child, null where nothing follows, and the letters that do follow.

    Nodes of a single word are left out, as are those above half of a word.
    """
    length = F.length("word")
    # One character of the length is the mark. The other word can be shorter by one.
    top = _node_at(F.when(length <= 4, 1).otherwise(F.floor(length / 2)))
    depths = F.when(length < 64, F.sequence(top, F.least(length, F.lit(32)))).otherwise(
        F.filter(F.array(*map(F.lit, DEPTHS)), lambda d: (d >= top) & (d <= length))
    )
    cut = words.select("word", F.explode(depths).alias("depth"))
    depth = F.col("depth")
    below = F.when(depth < 32, depth + 1).otherwise(depth * 2)
    # A word that ends at a node has an empty label there, only to be counted.
    edges = cut.groupBy(F.substr("word", F.lit(1), depth).alias("node"), F.substr("word", depth + 1, below - depth).alias("label")).agg(
        F.count(F.lit(1)).alias("words"), F.min(F.substr("word", depth + 1, length)).alias("rest"), F.max(below >= length).alias("ends"),
        F.bit_or(_letter(F.substr("word", below + 1, F.lit(1)))).alias("letters"),
    )
    edges = edges.withColumn("all", F.sum("words").over(Window.partitionBy("node"))).where("all > 1 AND label <> ''")
    one = F.col("words") == 1
    return edges.select(
        "node", F.when(one, F.col("rest")).otherwise(F.col("label")).alias("label"), (one | F.col("ends")).alias("ends"),
        F.when(~one, F.concat("node", "label")).alias("child"), "letters",
    )


def one_edit_neighbours(words: DataFrame) -> DataFrame:
    """word and near for every two values of ``words.word`` that differ by one inserted, deleted or replaced character.

    The values are distinct, not null and have at least two characters. Each pair is listed in both directions.
    """
    checkpoint_root(words.sparkSession)
    oriented = _both_ways(words)
    edges = trie_edges(oriented).checkpoint()
    length = F.length("word")
    letters = length - 1
    # No other word may end above the node where the walk starts.
    last_half = F.least(F.ceil(letters / 2), letters - 2)
    start = _node_at(1 + F.when(F.col("word").startswith(">"), F.floor(letters / 2)).otherwise(last_half))
    states = oriented.select("word", start.alias("position"), F.substr("word", F.lit(1), start).alias("node"), F.lit(0).alias("edits"))
    found = None
    while found is None or not states.isEmpty():
        moved = _advance(states, edges).checkpoint()
        # A last character that the other word lacks is an edit as well.
        done = moved.where(F.col("ends") & (F.col("edits") + length - F.col("position") == 1)).select("word", F.col("reached").alias("near"))
        found = done if found is None else found.union(done)
        states = moved.where("child IS NOT NULL").select("word", "position", F.col("child").alias("node"), "edits")
    plain = [F.when(F.col(c).startswith(">"), F.substring(c, 2, 1 << 30)).otherwise(F.reverse(F.substring(c, 2, 1 << 30))).alias(c) for c in ("word", "near")]
    return found.select(*plain).distinct()


def _advance(states: DataFrame, edges: DataFrame) -> DataFrame:
    """The states after one more edge, each with the text reached, and whether a word ends there."""
    position, size, edits = F.col("position"), F.length("label"), F.col("edits")

    def part(longer: int) -> Column:
        return F.substr("word", position + 1, size + longer)

    def after(longer: int) -> Column:
        """The position after an edit that makes the word's part shorter or longer than the label, or null."""
        fits = (position + size + longer <= F.length("word")) & (F.levenshtein(part(longer), F.col("label"), 1) == 1)
        return F.when(fits, F.struct((position + size + longer).alias("position"), F.lit(1).alias("edits")))

    # While label and word agree, the edit comes later.
    same = F.array(F.struct((position + size).alias("position"), edits.alias("edits")))
    changed = F.when(edits == 0, F.array_compact(F.array(after(-1), after(0), after(1)))).otherwise(F.array().cast("array<struct<position:int,edits:int>>"))
    moved = states.join(edges, "node").withColumn("next", F.when(part(0) == F.col("label"), same).otherwise(changed)).where(F.size("next") > 0)
    moved = moved.select("word", F.explode("next").alias("next"), F.concat("node", "label").alias("reached"), "ends", "child", "letters")
    moved = moved.select("word", "next.*", "reached", "ends", "child", "letters")
    # After an edit the walk goes on only where the next letter follows.
    follows = F.col("letters").bitwiseAND(_letter(F.substr("word", F.col("position") + 1, F.lit(1)))) != 0
    over = F.col("position") == F.length("word")
    return moved.where((F.col("edits") == 0) | F.when(over, F.col("ends")).otherwise(F.col("child").isNotNull() & follows)).drop("letters")


def spelling_variants(counts: DataFrame, ratio: int = 5) -> DataFrame:
    """word, form, root, n, n_near and form_n for every row of ``counts`` (word, n; every word once).

    A word's form is the most frequent of the words that differ from it by one
    character, the first in code point order among equals, if that is at least
    ``ratio`` times as frequent; else null. root is reached by following the
    forms from word to word, and is the word itself where there is none. n_near
    counts the words that differ by one character, and form_n is the form's n.
    Words of fewer than two characters have no neighbours here.
    """
    checkpoint_root(counts.sparkSession)
    counts = counts.select("word", "n").where("word IS NOT NULL").checkpoint()
    near = one_edit_neighbours(counts.where(F.length("word") > 1))
    near = near.join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    words = counts.join(best, "word", "left")
    is_form = -F.col("best.less") >= ratio * F.col("n")
    words = words.select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n"),
    ).checkpoint()
    roots = _roots(words.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(ahead: DataFrame) -> DataFrame:
    """word and root: the end of each chain. Every round doubles the number of steps taken, and forms grow more frequent, so chains are short."""
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = ahead.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        moved = moved.checkpoint()
        ahead = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return ahead
