"""Lexical search for many items against a plain BM25 over every pair of item and document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from adtrail.llm import lexical_search
from adtrail.llm.lexical_search import rank_documents, share_sums

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def made_up_texts(n: int, seed: int) -> list[str | None]:
    """Sentences of made-up words, some shared, with odd texts among them."""
    random_ = random.Random(seed)
    words = [w + x for w in ("ab", "Cé", "x1", "the") for x in ("", "o", "ÉT", "_k", "9")]
    texts = [" ".join(random_.choices(words, k=random_.randint(1, 40))) for _ in range(n)]
    return [*texts, *texts[:5], "", None, " \n-!", "the " * 500, "nowhere"]


def plain_ranking(docs, items, k):
    docs = [(i, Counter(TERM.findall((text or "").translate(LOWER)))) for i, text in docs]
    documents, terms = sum(1 for _, d in docs if d), sum(sum(d.values()) for _, d in docs)
    holders = Counter(t for _, d in docs for t in d)
    rows = []
    for item, text in set(items):
        found = []
        for i, d in docs:
            m = 25 + 75 * sum(d.values()) * documents // max(terms, 1)
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[t] + 1))) * (10**9 * d[t] // (1000 * d[t] + 8 * m))
                        for t in TERM.findall((text or "").translate(LOWER)) if d[t])
            if score > 0:
                found.append((-score, i is None, i or 0, i))
        rows += [(item, rank + 1, i, -score) for rank, (score, _, _, i) in enumerate(sorted(found)[:k])]
    return sorted(rows, key=str)


@pytest.mark.parametrize("pass_words, block", [(1_000_000, 4_000_000), (60, 500)])
def test_ranking_equals_plain_scores(spark, monkeypatch, pass_words, block):
    """Also with items searched for in several passes and documents in blocks of a few rows."""
    monkeypatch.setattr(lexical_search, "PASS_WORDS", pass_words)
    monkeypatch.setattr(lexical_search, "BLOCK_NUMBERS", block)
    docs = [(i * 7 % 97, text) for i, text in enumerate(made_up_texts(90, 1))] + [(None, "the abo"), (None, "x19"), (3, "the abo"), (3, "the abo")]
    items = [(i, text) for i, text in enumerate(made_up_texts(12, 2))] + [(None, "x19 abo"), (0, "abo abo the"), (0, "abo abo the")]
    # The extra columns have names that the operator uses itself.
    doc_rows = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id int, text string, score int, item_no int").repartition(3)
    ranked = rank_documents(doc_rows, spark.createDataFrame(items, "item_id int, text string"), k=4)
    assert ranked.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, ranked.collect()), key=str) == plain_ranking(docs, items, 4)


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b")], "doc_id int, text string"), spark.createDataFrame([], "item_id string, text string")
    items = spark.createDataFrame([("i", "a")], none.schema)
    assert rank_documents(docs, none).count() == 0
    assert rank_documents(docs.limit(0), items).collect() == []
    assert rank_documents(docs.selectExpr("doc_id", "cast(null as string) text"), items).collect() == []


def test_shared_sums_are_computed_once():
    """Eight words that four items share take seven sums, however many items hold them."""
    common = dict.fromkeys(range(8), 1)
    items = [Counter(common | {10 + i: 2, 20 + i: 1}) for i in range(4)] + [Counter({3: 5})]
    graph = share_sums(items)
    assert graph.nodes - len(graph.leaves) == 7
    values = np.random.default_rng(3).integers(0, 1000, (30, 6))
    leaf_values = np.array([values[term] * count for term, count in graph.leaves])
    expected = [sum(values[term] * count for term, count in item.items()) for item in items]
    assert (graph.item_sums(leaf_values) == np.array(expected)).all()
