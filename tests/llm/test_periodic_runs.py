"""Periodic runs against a scan of every period at every place."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import pytest

from adtrail.llm import periodic_runs
from adtrail.llm.periodic_runs import _texts_with_runs, find_periodic_runs, summarize_runs


def plain_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((*where, period) for where, period in found.items())


def collapsed(words: list[bytes]) -> bytes:
    dropped = {place for start, length, period in plain_runs(words) for place in range(start + period, start + length)}
    return b" ".join(word for place, word in enumerate(words) if place not in dropped)


def made_up_text(random_: random.Random) -> bytes:
    """Words of a small made-up vocabulary, many of them in repeated blocks, also nested and overlapping ones."""
    words: list[str] = []
    while len(words) < random_.randint(0, 200):
        block = random_.choices("abcd", k=random_.randint(1, 12))
        if random_.random() < 0.3:
            block = block * random_.randint(2, 9) + ["é"]
        words += random_.choice([block * random_.randint(1, 12) + block[:random_.randint(0, 3)], random_.choices("xyzuvwab", k=20)])
    return " \n".join(words).encode()


@pytest.mark.parametrize("rounds, tried", [(40, 2_000_000), (1, 50), (0, 700)])
def test_runs_equal_a_full_scan(monkeypatch, rounds, tried):
    """However far the texts are compressed before the rest is joined in pairs."""
    monkeypatch.setattr(periodic_runs, "ROUNDS", rounds)
    monkeypatch.setattr(periodic_runs, "TRIED_TOGETHER", tried)
    random_ = random.Random(rounds)
    for _ in range(60):
        texts = [made_up_text(random_) for _ in range(random_.randint(1, 5))]
        texts = [*texts, b"", texts[0], None]
        found = [(n, [tuple(run.values()) for run in runs], text) for n, runs, text in _texts_with_runs(texts)]
        assert found == [(len(words), plain_runs(words), collapsed(words)) for words in ((text or b"").split() for text in texts)]


def test_documents(spark, monkeypatch):
    """Odd rows and a group size that parts the documents; an extra column has a name that the operator uses itself."""
    monkeypatch.setattr(periodic_runs, "GROUP_WORDS", 100)
    random_ = random.Random(9)
    texts = [made_up_text(random_).decode() for _ in range(40)]
    rows = [*enumerate(texts), (3, texts[3]), (3, texts[4]), (None, texts[5]), (50, None), (51, ""), (52, "\t \n"), (53, "one " * 5000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id int, text string, runs string").repartition(2)
    found = {(r["doc_id"], r["collapsed_text"]): [tuple(run) for run in r["runs"]] for r in find_periodic_runs(docs).collect()}
    words = [(i, (text or "").encode().split()) for i, text in rows]
    assert found == {(i, collapsed(w).decode()): plain_runs(w) if i != 53 else [(0, 5000, 1)] for i, w in words}
    summary = summarize_runs(docs)
    assert sorted(map(tuple, summary.collect()), key=str) == sorted((summarized(i, w) for i, w in words), key=str)
    assert summarize_runs(docs.limit(0)).collect() == []


def summarized(name, words):
    runs = plain_runs(words)
    best = min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=(None, None, None))
    lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    return (name, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
            hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(collapsed(words)).hexdigest())
