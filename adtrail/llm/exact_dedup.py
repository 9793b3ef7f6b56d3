"""Exact duplicates found through recipes of content-defined chunks.

A text is cut where its own content says so, which makes equal texts fall into
equal chunks.  Chunks are deduplicated across all documents and every
fingerprint is checked against the chunk texts behind it; from then on a
document is its recipe, the ordered list of chunk fingerprints, and long texts
are compared and grouped without being moved again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A chunk has at least 1,024 characters and ends behind the next letter from a to e that starts a word,
# or after 4,096 characters.
CHUNK = r"(?s).{1024,4096}?(?<=\s[a-e])|.{1,4096}"


def normalized(text: Column) -> Column:
    """The text that is compared: A to Z in lower case, null as the empty text."""
    text = F.coalesce(text, F.lit(""))
    # lower() changes other letters too, but is much faster where there are none.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    chunk_fingerprint: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per row of ``docs``: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are the same after lower-casing A to Z; null counts
    as empty.  Of equal texts the largest id is kept.  Rows that repeat an id
    with its text count in ``group_size`` and share its verdict; a row without
    an id is kept only if no equal text has one.  Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), normalized(F.col(text_col)).alias("text"))
    chunks = F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0))
    pieces = texts.select(F.explode(chunks).alias("chunk")).select(chunk_fingerprint(F.col("chunk")).alias("print"), "chunk")
    # Fingerprints that stand for more than one chunk text: next to none with 64 bits, but never taken on trust.
    unsure = stored(pieces.distinct().groupBy("print").count().where("count > 1").select("print"))

    recipes = texts.select("id", F.transform(chunks, lambda chunk: chunk_fingerprint(chunk)).alias("recipe"),
                           F.sha2("text", 256).alias("text_sha256"), F.lit(None).cast("string").alias("text"))
    if not unsure.isEmpty():
        # Documents that hold such a chunk are told apart by their whole text as well.
        held = (texts.select("id", F.explode(F.transform(chunks, lambda chunk: chunk_fingerprint(chunk))).alias("print"))
                .join(unsure, "print", "left_semi").select(F.col("id").alias("held_id"), F.lit(True).alias("doubtful")).distinct())
        doubtful = texts.join(held, F.col("id").eqNullSafe(F.col("held_id")), "left")
        recipes = doubtful.select("id", F.transform(chunks, lambda chunk: chunk_fingerprint(chunk)).alias("recipe"),
                                  F.sha2("text", 256).alias("text_sha256"), F.when(F.col("doubtful"), F.col("text")).alias("text"))
    recipes = stored(recipes.withColumn("text", F.coalesce("text", F.lit(""))))
    # Stored, so that the join deals out both sides itself and can split up a group of very many copies.
    groups = stored(recipes.groupBy("recipe", "text").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")))
    return (recipes.join(groups, ["recipe", "text"])
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
