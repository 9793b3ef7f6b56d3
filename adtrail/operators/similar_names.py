"""Joining names that share most of their words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def name_words(name: Column) -> Column:
    """The different words of a name, in lower case and in order; words stand between spaces."""
    return F.array_sort(F.array_distinct(F.filter(F.split(F.lower(name), " "), lambda word: word != "")))


def _rarest_words(names: DataFrame, group: str, frequencies: DataFrame, min_similarity: float) -> DataFrame:
    """Each name with those of its words of which two similar names must share one.

    If names of n words may differ in so many words only, one of the first
    ``n - ceil(min_similarity * n) + 1`` words is common to both, whatever the
    order of words, as long as it is the same for all names.  The rarest words
    come first, so hardly any names meet in vain.
    """
    n = F.size("words")
    needed = n - F.ceil(n * F.lit(min_similarity) - F.lit(1e-9)).cast("int") + 1
    return (names.withColumn("word", F.explode("words")).join(frequencies, [group, "word"])
            .groupBy(group, "words").agg(F.array_sort(F.collect_list(F.struct("n_names", "word"))).alias("ranked"))
            .select(group, "words", F.explode(F.slice("ranked", F.lit(1), needed)["word"]).alias("word")))


def similar_names(left: DataFrame, right: DataFrame, group: str, min_similarity: float) -> DataFrame:
    """Pairs of similar names of one group: ``(group, left_words, right_words, similarity)``.

    Both sides are given as ``(group, words)`` with words from ``name_words``.
    The similarity is the number of words in both names divided by the number
    in at least one.  Every pair that reaches ``min_similarity`` (above 0) is
    found once, without comparing all names of a group.
    """
    left, right = (side.select(group, "words").where(F.col(group).isNotNull() & (F.size("words") > 0)).distinct() for side in (left, right))
    frequencies = (left.union(right).distinct().select(group, F.explode("words").alias("word"))
                   .groupBy(group, "word").agg(F.count("*").alias("n_names")))
    keys = [_rarest_words(side, group, frequencies, min_similarity).withColumnRenamed("words", f"{name}_words")
            for name, side in (("left", left), ("right", right))]
    shared = F.size(F.array_intersect("left_words", "right_words"))
    similarity = shared / (F.size("left_words") + F.size("right_words") - shared)
    return (keys[0].join(keys[1], [group, "word"]).withColumn("similarity", similarity)
            .where(F.col("similarity") >= min_similarity).drop("word").distinct())
