"""Exact, near and passage duplicates against brute force on small rows."""

from __future__ import annotations

import hashlib
import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from adtrail.llm import repeated_windows, simhash
from adtrail.llm.components import connected_components
from adtrail.llm.exact_dedup import mark_duplicates
from adtrail.llm.repeated_windows import remove_repeated_windows
from adtrail.llm.simhash import fingerprint_text, linked_fingerprints, near_duplicates


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Random words with copies, edited copies, shared passages and odd texts, made up for these tests."""
    random_ = random.Random(5)
    word = lambda: "".join(random_.choice("abdeionrst") for _ in range(random_.randint(1, 7)))
    plain = [" ".join(word() for _ in range(random_.randint(1, 120))) for _ in range(60)]
    passage = " ".join(word() for _ in range(60))
    edited = [t.replace(t.split()[0], "other", 1) for t in plain[:20]]
    shared = [f"{t}\n{passage}\t{t[:40]}" for t in plain[20:35]]
    odd = ["", "", None, " \n ", "ONE", "one", "É one", "é one", "x " * 300, "word" * 3000, passage + " " + passage]
    texts = [*plain, *plain[:10], *[t.upper() for t in plain[:5]], *edited, *shared, *odd]
    return [(i * 3, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    # The extra columns have names that the operators use themselves.
    rows = [(i, t, i, "a", "b", 1, 2, 3) for i, t in made_up_texts()]
    names = "doc_id long, text string, id long, fingerprint string, kept string, root int, n_words int, places int"
    return spark.createDataFrame(rows, names).repartition(3)


def lowered(text: str | None) -> bytes:
    return (text or "").encode().lower()


def expected_keepers() -> dict[int, tuple[int, int, str]]:
    groups: dict[bytes, list[int]] = {}
    for i, text in made_up_texts():
        groups.setdefault(lowered(text), []).append(i)
    return {i: (max(ids), len(ids), hashlib.sha256(text).hexdigest()) for text, ids in groups.items() for i in ids}


@pytest.mark.parametrize("fingerprint", [F.xxhash64, lambda chunk: F.length(chunk).cast("long")])
def test_exact_duplicates(docs, fingerprint):
    """The second fingerprint is the same for many chunks, which must not make their texts equal."""
    found = {r["doc_id"]: (r["keep_id"], r["group_size"], r["text_sha256"]) for r in mark_duplicates(docs, chunk_fingerprint=fingerprint).collect()}
    assert found == expected_keepers()


def test_long_texts_differ_in_their_last_chunk(spark):
    long = "some words again " * 2000
    rows = [(1, long + "x"), (2, long + "y"), (3, long + "x"), (3, long + "x"), (None, long + "y"), (None, "alone")]
    found = mark_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in found), key=str) == [
        (1, 3, 3, False), (2, 2, 2, True), (3, 3, 3, True), (3, 3, 3, True), (None, 2, 2, False), (None, None, 1, True)]


def plain_fingerprint(text: str | None) -> int:
    words = lowered(text).split()
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + size]), 42) for i in range(len(words) - size + 1)] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_are_majority_votes():
    for _, text in made_up_texts():
        assert fingerprint_text(text, 3) == plain_fingerprint(text)


@pytest.mark.parametrize("subtree_rows", [simhash.SUBTREE_ROWS, 2])
def test_near_duplicates(docs, monkeypatch, subtree_rows):
    """With tiny subtrees every group is cut into parts, which must lose no link."""
    monkeypatch.setattr(simhash, "SUBTREE_ROWS", subtree_rows)
    prints = {i: plain_fingerprint(t) for i, t in made_up_texts()}
    component = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and component[b] < component[a]:
                    component[a], changed = component[b], True
    found = {r["doc_id"]: (r["fingerprint"] % 2 ** 64, r["component_id"]) for r in near_duplicates(docs).collect()}
    assert found == {i: (prints[i], component[i]) for i in prints}


def test_trie_walk_finds_all_near_pairs():
    random_ = np.random.default_rng(1)
    centres = random_.integers(0, 2 ** 63, 20, dtype=np.uint64)
    flips = np.uint64(1) << random_.integers(0, 64, (400, 2), dtype=np.uint64)
    keys = np.unique(centres[random_.integers(0, 20, 400)] ^ flips[:, 0] ^ flips[:, 1])
    pairs = {(min(a, b), max(a, b)) for left, right in simhash.walk_pairs(keys, np.array([0]), np.array([len(keys)]), 3)
             for a, b in zip(left.tolist(), right.tolist())}
    assert pairs == {(i, j) for i in range(len(keys)) for j in range(i + 1, len(keys)) if int(keys[i] ^ keys[j]).bit_count() <= 3}


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(5, 5)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 100 for i in range(101, 141)} | {i: 7 for i in range(200, 260)}


def plain_removal(rows: list[tuple[int, str | None]], size: int) -> dict[int, tuple[int, int, str]]:
    seen, out = set(), {}
    for i, text in sorted(rows):
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - size + 1):
            window = tuple(words[at:at + size])
            if window in seen:
                gone.update(range(at, at + size))
            seen.add(window)
        out[i] = len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
    return out


@pytest.mark.parametrize("gathered", [repeated_windows.GATHERED_WINDOWS, 50])
def test_repeated_passages(docs, monkeypatch, gathered):
    monkeypatch.setattr(repeated_windows, "GATHERED_WINDOWS", gathered)
    for size in (5, 20):
        found = remove_repeated_windows(docs, size)
        assert {"id", "fingerprint", "places"} < set(found.columns)
        assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in found.collect()} == plain_removal(made_up_texts(), size)


def test_larger_texts_are_compared_in_more_slices(docs, monkeypatch):
    kept = lambda: sorted(map(tuple, remove_repeated_windows(docs, 5).select("doc_id", "kept_text").collect()))
    whole = kept()
    monkeypatch.setattr(repeated_windows, "SLICE_BYTES", 1000)
    intervals = repeated_windows.removal_intervals(docs, 5, "doc_id", "text")
    assert intervals.rdd.getNumPartitions() == -(-sum(len((t or "").encode()) for _, t in made_up_texts()) // 1000)
    assert kept() == whole


def test_passages_of_repeated_rows_and_rows_without_id(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text), (1, text), (None, text), (2, text)]
    found = remove_repeated_windows(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), r["n_removed"]) for r in found) == [("1", 0), ("1", 0), ("2", 30), ("None", 0)]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert mark_duplicates(empty).count() == near_duplicates(empty).count() == remove_repeated_windows(empty).count() == 0


def test_links_within_eight_bits_match_brute_force(spark):
    random_ = random.Random(10)
    prints = [random_.getrandbits(63) for _ in range(40)]
    prints += [p ^ 0x0101010101010101 << i % 7 for i, p in enumerate(prints[:20])]  # one bit in every byte
    near = {frozenset(pair) for pair in combinations(prints, 2) if (pair[0] ^ pair[1]).bit_count() <= 8}
    links = linked_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 8).collect()
    assert len(near) == 20 and {frozenset(link) for link in links} == near
