"""Spelling variants: rare words one edit away from a much more frequent one.

All words form a trie whose edges are rows: ``(node, next, child)``, a node being
the hash of a prefix. A word enters it at every position of its second half with
one letter dropped or exchanged, which gives states ``(word, position, node)``
with their one edit spent. States then follow the edges level by level, and
those that reach the end of a word have found a neighbour. Edits in the first
half are found the same way in the trie of reversed words, so no state ever
starts near a root, where everything branches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.tables import stored

RUN = r"[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Levels that states climb one by one; what is left of longer words is then looked up whole.
LEVELS = 24


def common_words(docs: DataFrame, shortest: int = 6, least: int = 5, text_column: str = "text") -> DataFrame:
    """``(word, n)`` for runs of Latin letters, A-Z in lower case, of at least ``shortest`` letters and ``least`` occurrences."""
    runs = docs.select(F.explode(F.regexp_extract_all(text_column, F.lit(RUN), F.lit(0))).alias("run")).where(F.length("run") >= shortest)
    spelled = runs.groupBy("run").agg(F.count("*").alias("n"))
    return spelled.groupBy(F.translate("run", CAPITALS, CAPITALS.lower()).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def spelled() -> Column:
    """The word as its side of the trie reads it."""
    return F.when(F.col("side") == 1, F.reverse("word")).otherwise(F.col("word"))


def letter(at: Column) -> Column:
    """The letter at a position counted from 0; empty at the end of the word."""
    return F.substring(spelled(), at + 1, F.lit(1))


def prefix_node(length: Column) -> Column:
    return F.xxhash64("side", F.substring(spelled(), F.lit(1), length))


def neighbour() -> Column:
    """The word with its letter at ``position`` replaced by ``put``, which may be empty."""
    edited = F.concat(F.substring(spelled(), F.lit(1), F.col("position")), F.col("put"), F.substring(spelled(), F.col("position") + 2, F.length("word")))
    return F.when(F.col("side") == 1, F.reverse(edited)).otherwise(edited)


def near_pairs(words: DataFrame, shortest: int = 6) -> DataFrame:
    """``(word, near)`` in both directions for words that differ by one inserted, deleted or replaced letter.

    No word may be shorter than ``shortest``.
    """
    sides = words.select("word", F.explode(F.array(F.lit(0), F.lit(1))).alias("side"))
    steps = sides.withColumn("position", F.explode(F.sequence(F.lit(shortest // 2), F.length("word"))))
    steps = stored(
        steps.select(
            "word", "side", "position", prefix_node(F.col("position")).alias("node"), letter(F.col("position")).alias("next"),
            letter(F.col("position") + 1).alias("after"), prefix_node(F.col("position") + 1).alias("child"), prefix_node(F.col("position") + 2).alias("grandchild"),
        ),
        "trie-steps",
    )
    edges = stored(steps.select("node", "next", "child").distinct(), "trie-edges")
    forks = steps.where("next != ''").select("node", F.col("next").alias("put"), "after", "grandchild").distinct()

    second_half = steps.where((F.col("position") >= F.expr("(length(word) + side) div 2")) & (F.col("next") != ""))
    dropped = second_half.where("next != after").select("word", "side", "position", F.lit("").alias("put"), "node", (F.col("position") + 1).alias("at"))
    # An exchange is found from the word with the smaller letter; the letter after it is matched at once.
    exchanged = second_half.select("word", "side", "position", "node", "next", "after").join(forks, ["node", "after"]).where("put > next")
    ended = F.col("after") == ""
    exchanged = exchanged.select("word", "side", "position", "put", F.when(~ended, F.col("grandchild")).alias("node"), (F.col("position") + 2).alias("at"))
    states = stored(dropped.unionByName(exchanged), "trie-states")

    found = states.where("node is null")
    for _ in range(LEVELS):
        states = states.where("node is not null").withColumn("next", letter(F.col("at")))
        moved = states.join(edges, ["node", "next"])
        states = stored(moved.select("word", "side", "position", "put", F.when(F.col("next") != "", F.col("child")).alias("node"), (F.col("at") + 1).alias("at")), "trie-states")
        if states.isEmpty():
            break
        found = found.unionByName(states.where("node is null"))
    else:
        long = states.where("node is not null")
        found = found.unionByName(long.withColumn("near", neighbour()).join(words.select(F.col("word").alias("near")), "near", "left_semi").select(*found.columns))
    pairs = found.select("word", neighbour().alias("near"))
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near"))).distinct()


def followed(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the chain of ``(word, form)`` rows ends that starts at each word; it may not run in circles."""
    links = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        links = stored(links.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"), F.isnotnull("onward").alias("moved")), "word-roots")
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.select("word", "root")


def spelling_variants(docs: DataFrame, shortest: int = 6, least: int = 5, times: int = 5, text_column: str = "text") -> DataFrame:
    """Common words of the texts with the form that each is probably a variant of.

    ``(word, form, root, n, n_near, form_n)``: ``n_near`` counts the words one
    edit away. The most frequent of these, the first in code-point order among
    equals, is the word's ``form`` if it occurs at least ``times`` as often, and
    ``root`` is where following forms ends: the word itself if it has none.

    Null texts have no words, repeated rows count each time, an empty table
    gives no rows, and other columns are not read.
    """
    words = stored(common_words(docs, shortest, least, text_column), "common-words")
    near = near_pairs(words, shortest).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    frequent = -F.col("best.less") >= times * F.col("n")
    judged = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n"),
    )
    judged = stored(judged, "word-forms")
    roots = followed(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
