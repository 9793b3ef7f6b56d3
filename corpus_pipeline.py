"""From raw documents to training tokens: the corpus pipeline.

Each stage takes the documents that the one before it kept and returns those it
keeps; the last one returns tokens.  ``run`` applies them all.  Every row is a
document of its own, also if it repeats an id or has none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.bpe import default_tokenizer, encode
from adtrail.llm.exact_dedup import mark_duplicates
from adtrail.llm.quality_rules import judge_quality
from adtrail.llm.simhash import near_duplicates
from adtrail.llm.source_mixing import mix_sources
from adtrail.session import shared_dir
from adtrail.sources.tables import read_table


#: The column that tells rows apart while a stage judges them.
KEY = "_row_key"


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs``, as read from Parquet, with a KEY that no two rows share: the id, then the row's place in the stored files."""
    return docs.withColumn(KEY, F.struct("doc_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")))


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose KEY is in ``kept``."""
    return _keyed(docs).join(kept.select(KEY), KEY, "left_semi").select(*docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _only(docs, judge_quality(_keyed(docs), id_col=KEY).where("kept"))


def exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return _only(docs, mark_duplicates(_keyed(docs), id_col=KEY).where("kept"))


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies."""
    ids_first = _keyed(docs).withColumn("_ranked", F.struct(F.isnull("doc_id").alias("without_id"), F.col(KEY)))
    groups = near_duplicates(ids_first, id_col="_ranked")
    return _only(docs, groups.where("_ranked = component_id").select(f"_ranked.{KEY}"))


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document once, and those of small sources up to twice, to even out the sources.

    The rows come in the mixed reading order: whole passes one after the other,
    in each of which the blocks of all sources take turns.
    """
    picks = mix_sources(_keyed(docs), id_col=KEY).select(KEY, F.struct("pass", "turn", F.xxhash64(KEY, "pass")).alias("_place"))
    return _keyed(docs).join(picks, KEY).sort("_place").select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document."""
    return docs.select("doc_id", "source", encode(F.col("text"), default_tokenizer()).alias("ids"))


STAGES = [
    ("quality rules", quality_rules),
    ("exact duplicates", exact_duplicates),
    ("near duplicates", near_duplicate_groups),
    ("source mix", source_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written as Parquet and read by the next stage."""
    folder = f"{shared_dir(spark)}/corpus-pipeline-{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
