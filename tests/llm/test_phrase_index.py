"""Phrase and proximity matches against a scan of every place of every document."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from adtrail.llm.phrase_index import find_phrases
from adtrail.llm.queries import benchmark_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def words_of(text):
    return WORD.findall((text or "").translate(LOWER))


def made_up_rows(seed: int):
    """Items and documents of made-up words; the documents hold passages of items, some with a word moved or changed."""
    random_ = random.Random(seed)
    word = lambda: "".join(random_.choice(["a", "é", "b", "O", "7"]) for _ in range(random_.randint(1, 3)))
    sentence = lambda n: " ".join(word() for _ in range(n))
    items = [(i, sentence(random_.choice([1, 3, 5, 9, 14]))) for i in range(20)] + [(20, None), (21, " -"), (3, "a b"), (None, "b A"), (22, "a a a a a a")]
    docs = []
    for i in range(120):
        parts = [sentence(random_.randint(0, 12))]
        for _ in range(random_.randint(0, 3)):
            passage = (random_.choice(items)[1] or "").split()
            if passage and random_.random() < 0.5:
                at = random_.randrange(len(passage))
                passage.insert(random_.randrange(len(passage)), passage.pop(at))
            parts += [" ,\n".join(passage).upper() if random_.random() < 0.2 else " ".join(passage), sentence(random_.randint(0, 4))]
        docs.append((i, " ".join(parts)))
    return items, docs + [(5, docs[6][1]), (5, docs[5][1]), (None, docs[7][1]), (None, docs[8][1]), (200, None), (201, ""), (202, "a " * 400)]


def phrases(items, size):
    return {(item, tuple(words[s:s + size])) for item, text in items for words in [words_of(text)] if words
            for s in range(max(1, len(words) - size + 1))}


def plain_matches(items, docs, size, slack):
    counts = Counter(word for _, text in set(docs) for word in words_of(text))
    found = []
    for doc, text in docs:
        words, matches = words_of(text), set()
        for item, phrase in phrases(items, size):
            rarest = min(range(len(phrase)), key=lambda j: (counts[phrase[j]], j))
            for start in range(-slack - len(phrase), len(words)):
                exact = start >= 0 and tuple(words[start:start + len(phrase)]) == phrase
                near = slack and 0 <= start + rarest < len(words) and words[start + rarest] == phrase[rarest] and all(
                    word in words[max(start + j - slack, 0):max(start + j + slack + 1, 0)] for j, word in enumerate(phrase))
                if exact or near:
                    matches.add((item, start, start + len(phrase) - 1, exact))
        found.append((doc, len(words), matches))
    return sorted(found, key=lambda row: (str(row[:2]), sorted(map(str, row[2]))))


@pytest.mark.parametrize("size, slack", [(4, 0), (4, 2), (1, 0)])
def test_matches_equal_a_full_scan(spark, size, slack):
    items, docs = made_up_rows(size)
    # The extra columns have names that the operator uses itself.
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id int, text string, words string, doc int").repartition(3)
    result = find_phrases(rows, spark.createDataFrame(items, "item_id int, text string"), size, slack)
    assert result.columns == ["doc_id", "n_words", "matches"]
    found = [(r["doc_id"], r["n_words"], set(map(tuple, r["matches"]))) for r in result.collect()]
    assert sorted(found, key=lambda row: (str(row[:2]), sorted(map(str, row[2])))) == plain_matches(items, docs, size, slack)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id int, text string"), spark.createDataFrame([("i", "a")], "item_id string, text string")
    assert [tuple(r) for r in find_phrases(docs, items.limit(0)).collect()] == [(1, 2, [])]
    assert [tuple(r) for r in find_phrases(docs, items.selectExpr("item_id", "cast(null as string) text")).collect()] == [(1, 2, [])]
    assert find_phrases(docs.limit(0), items).collect() == []


def test_contamination_report(spark, tmp_path):
    """The words, items and digest of the job, over tables written for this test."""
    items, docs = made_up_rows(11)
    spark.createDataFrame(items, "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame(docs, "doc_id int, text string").write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc, n_words, matches in plain_matches(items, docs, 10, 0):
        names = sorted({str(item) for item, *_ in matches if item is not None})
        hit = {place for _, first, last, _ in matches for place in range(first, last + 1)}
        expected.append((doc, n_words, len(hit), len({item for item, *_ in matches}), hashlib.sha256(",".join(names).encode()).hexdigest(), bool(hit)))
    assert sorted(map(tuple, benchmark_contamination(spark, str(tmp_path)).collect()), key=str) == sorted(expected, key=str)
