"""The jobs over a folder of tables: one function ``(spark, tables_dir)`` for each operator.

Each applies its operator, with the settings used in production, to every row
of its table.  Tables are Parquet files or folders named ``<table>.parquet``.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.bpe import decode, default_tokenizer, encode
from adtrail.llm.exact_dedup import mark_duplicates
from adtrail.llm.lexical_search import rank_documents
from adtrail.llm.phrase_index import find_phrases
from adtrail.llm.quality_classifier import fit_quality_model
from adtrail.llm.quality_rules import judge_quality
from adtrail.llm.repeated_windows import remove_repeated_windows
from adtrail.llm.samples import labelled_sample
from adtrail.llm.simhash import near_duplicates
from adtrail.llm.source_mixing import mix_sources
from adtrail.llm.surrogates import replace_private_data
from adtrail.llm.toxicity import fit_severity_model
from adtrail.llm.url_filter import Rule, fit_url_model, host_of, judge_urls
from adtrail.sources.tables import read_table

#: Labelled documents, of each label, that a text classifier is fitted on at most.
SAMPLE_ROWS = 4_000
#: Documents whose id has this remainder are kept out of the quality classifier's training.
HELD_OUT = 2
#: Sites that are blocked or allowed whatever their urls look like.
URL_RULES = [Rule("net/", "block"), Rule("example.net/en/", "allow"), Rule("example.com/de/", "block"), Rule("org/fr/", "allow")]
#: Parts of host names that mark a site as unwanted, for labelling urls.
UNWANTED_SITES = "spam|adult|casino|(^|[.-])(bets|pills|ads)([.-]|$)"


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of good quality of every document, and whether the document was kept out of training."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == HELD_OUT
    model = fit_quality_model(labelled_sample(docs, labels.where(~held_out), "quality", SAMPLE_ROWS))
    return (docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies it belongs to."""
    docs = read_table(spark, tables_dir, "documents")
    return (near_duplicates(docs, shingle_words=3, max_bits=3)
            .withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document are repeats of earlier passages, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return (remove_repeated_windows(docs, window_words=20)
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))


def tokenize_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its tokens and of the text they decode to."""
    tokenizer_file = tokenizer_file or default_tokenizer()
    return (read_table(spark, tables_dir, "documents")
            .select("doc_id", encode(F.col("text"), tokenizer_file).alias("ids"))
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                    F.sha2(decode(F.col("ids"), tokenizer_file), 256).alias("decoded_sha256")))


def grade_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expected severity of toxic language in every document, and whether it counts as toxic."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_severity_model(labelled_sample(docs, read_table(spark, tables_dir, "labels"), "toxic", SAMPLE_ROWS))
    return (docs.select("doc_id", model.severity(F.col("text")).alias("severity"))
            .select("doc_id", "severity.expected_severity", "severity.toxic_probability",
                    (F.col("severity.toxic_probability") >= 0.5).alias("toxic")))


def filter_urls(spark: SparkSession, tables_dir: str, labelled: DataFrame | None = None) -> DataFrame:
    """Host, path, rule and verdict of every page's url.

    The trees learn from ``labelled`` (``url``, ``label`` 1 if unwanted).  Without
    it they learn from the pages themselves, where a url counts as unwanted if
    its host names one of the kinds of site in UNWANTED_SITES; they then find
    little beyond such names, so pass labels wherever there are any.
    """
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    if labelled is None:
        labelled = pages.select("url", host_of(F.col("url")).rlike(UNWANTED_SITES).cast("int").alias("label"))
    return judge_urls(pages, URL_RULES, fit_url_model(labelled)).select("page_id", "host", "path", "rule", "verdict", "unwanted")


def apply_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return judge_quality(read_table(spark, tables_dir, "documents"))


def mark_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the one that is kept of all with an equal text."""
    return mark_duplicates(read_table(spark, tables_dir, "documents"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of the mixed corpus, in which small sources are read up to twice."""
    return mix_sources(read_table(spark, tables_dir, "documents"), max_repeats=2.0)


def hide_private_data(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Every document with private data replaced by surrogates.

    The key is secret: whoever has it can test guesses.  It is drawn at random
    unless one is given, and only a given key makes surrogates last beyond a run.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return replace_private_data(docs, key or secrets.token_hex(32))


def search_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest in words to every benchmark item, to find training texts that came from a benchmark."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), k=10)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats windows of ten words from benchmark items, and from which items."""
    docs = find_phrases(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), window_words=10)
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda match: match["item"].cast("string"))))
    hit = F.array_distinct(F.flatten(F.transform("matches", lambda match: F.sequence(match["first"], match["last"]))))
    return docs.select("doc_id", "n_words", F.size(hit).cast("long").alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                       F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.size("matches") > 0).alias("contaminated"))
