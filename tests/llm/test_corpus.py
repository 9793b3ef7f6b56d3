"""Tokens, source mixing and the corpus pipeline."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from adtrail.llm.bpe import decode, default_tokenizer, encode, load_model, sufficient_lookahead
from adtrail.llm.source_mixing import mix_sources, temperature

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of tokenizers")


def odd_texts() -> list[str]:
    random_ = random.Random(2)
    joined = lambda parts, most: "".join(random_.choice(parts) for _ in range(random_.randint(1, most)))
    return ["", " ", "a" * 5000, "=" * 3000 + " x", " " * 70_000 + "x", "it's we'll 'S", "é漢字🙂" * 500, "\x00\x85  a", "ACGT" * 2000,
            "<|endoftext|>x <|endoftext|>", "\t\n" * 40_000 + "b",
            *(joined("aeinst rhoELN-=_*.0 1ab\n", 2000) for _ in range(40)),
            *(joined(["the", "ing", "tion", "er", "00", "a", "==", "--"], 1500) for _ in range(40))]


@needs_tokenizer
def test_tokens_are_those_of_the_tokenizers_library(spark):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(default_tokenizer())
    docs = spark.createDataFrame([(t, 1) for t in [*odd_texts(), None]], "text string, ids int")
    found = docs.select("text", encode(F.col("text"), default_tokenizer()).alias("ids")).withColumn("back", decode(F.col("ids"), default_tokenizer()))
    for row in found.collect():
        assert row["ids"] == library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["back"] == (row["text"] or "")


@needs_tokenizer
def test_long_words_are_encoded_with_bounded_lookahead():
    model = load_model(default_tokenizer())
    seen = []
    merge = model.merge
    model.merge = lambda ids: seen.append(len(ids)) or merge(ids)
    try:
        tokens = list(model.encode_word(b"ab" * 20_000))
    finally:
        del model.merge
    assert tokens == model.merge([model.byte_ids[b] for b in b"ab" * 20_000])
    assert max(seen) <= 4 * max(256, model.lookahead)


def test_lookahead_follows_chains_of_merges():
    assert sufficient_lookahead([]) == 0
    assert sufficient_lookahead([(b"a", b"b")]) == 1
    assert sufficient_lookahead([(b"b", b"c"), (b"a", b"bc"), (b"x", b"abc")]) == 3
    with pytest.raises(ValueError):
        sufficient_lookahead([(b"ab", b"c")])


def mixed_sizes(found) -> dict[str | None, int]:
    return dict(found.groupBy("source").agg(F.sum("n_tokens")).collect())


def test_mix_repeats_small_sources(spark):
    rows = [(i, "one two three four", "large") for i in range(2000)] + [(i, "one two\nthree four", "small") for i in range(2000, 2500)]
    rows += [(i, None, None) for i in range(2500, 3000)]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, source string, block int, budget int")
    found = mix_sources(docs, max_repeats=2.0)
    assert found.select("doc_id").distinct().count() == 3000
    sizes = mixed_sizes(found)
    assert sizes["large"] == 8000 and 500 * 1.99 <= sizes[None] <= 1000 and 2000 < sizes["small"] < 4000
    assert found.groupBy("doc_id").count().agg(F.max("count")).first()[0] == 2


def test_mix_with_budget_stays_within_it(spark):
    docs = spark.createDataFrame([(i, "a b c " * (i % 7), "xyz"[i % 3]) for i in range(3000)], "doc_id long, text string, source string")
    whole = mixed_sizes(mix_sources(docs, max_repeats=1.0))
    half = mixed_sizes(mix_sources(docs, max_repeats=1.0, budget=0.5))
    assert all(0.95 * whole[s] / 2 <= half[s] <= whole[s] / 2 + 1 for s in whole)


def test_temperature_meets_the_entropy(spark):
    shares = [0.7, 0.2, 0.06, 0.04]
    entropy = lambda e: -sum(w * math.log(w) for w in (s ** e / sum(t ** e for t in shares) for s in shares))
    sources = spark.createDataFrame([(s,) for s in shares], "share double")
    for target in (1.0, 1.3):
        assert entropy(temperature(sources, target_entropy=target).exponent) == pytest.approx(target, abs=1e-4)


def test_mix_of_nothing_and_of_one_source(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_sources(empty).count() == 0
    assert mix_sources(spark.createDataFrame([(1, "a", "s"), (1, "a", "s")], empty.schema)).count() == 2


def test_pipeline_judges_rows_that_share_an_id_or_have_none(spark, tmp_path):
    random_ = random.Random(9)
    word = lambda: "".join(random_.choice("abdeionrst") for _ in range(random_.randint(2, 7)))
    texts = [" ".join(word() for _ in range(400)) for _ in range(6)]  # so long that one more word leaves a near copy
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[1]), (2, "short"), (None, texts[1]), (None, texts[2]), (None, texts[2]),
            (None, "short"), (None, texts[3]), (3, texts[4]), (3, texts[4] + " more"), (None, texts[4] + " again"), (4, texts[5])]
    spark.createDataFrame([(*r, "en", "a") for r in rows], "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/0")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, spark.read.parquet(f"{tmp_path}/{number}"), str(tmp_path)).write.parquet(f"{tmp_path}/{number + 1}")
    found = [(r["doc_id"], r["text"][:200]) for r in spark.read.parquet(f"{tmp_path}/{number + 1}").collect()]
    assert sorted(i or 0 for i, _ in found) == [0, 0, 1, 2, 3, 4]
    assert {t for i, t in found if i is None} == {texts[2][:200], texts[3][:200]}


def test_mixed_documents_are_stored_in_reading_order(spark, tmp_path):
    rows = [(i, "one two three four", "en", "small" if i % 6 == 0 else "large") for i in range(600)]
    # The last column has the name of one that the stage works with.
    spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, lang string, source string, pass int").write.parquet(f"{tmp_path}/0")
    corpus_pipeline.source_mix(spark, spark.read.parquet(f"{tmp_path}/0"), str(tmp_path)).coalesce(1).write.parquet(f"{tmp_path}/1")
    found = spark.read.parquet(f"{tmp_path}/1").collect()
    assert {r["doc_id"] for r in found[:600]} == set(range(600)) and len(found) > 650  # one whole pass, then the repeats
    small = [i for i, r in enumerate(found[:600]) if r["source"] == "small"]
    assert all(later - earlier < 60 for earlier, later in zip(small, small[1:]))  # no stretch without the small source
    assert [r["doc_id"] for r in found[:600]] != sorted(r["doc_id"] for r in found[:600])


@needs_tokenizer
def test_pipeline(spark, tmp_path):
    random_ = random.Random(8)
    word = lambda: "".join(random_.choice("abdeionrst") for _ in range(random_.randint(2, 7)))
    texts = [" ".join(word() for _ in range(80)) for _ in range(120)]
    rows = [(i, t, "en", "ab"[i % 5 == 0], len(t or "")) for i, t in enumerate([*texts, texts[0].upper(), texts[1] + " more", "short", "", None])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns, name
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in found.collect()} == {*range(1, 121)}
    assert found.where("size(ids) < 80").isEmpty()
