"""Removing passages that an earlier document, or an earlier place, already holds.

Every window of ``window_words`` consecutive words gets a 64-bit Rabin-Karp
hash.  Spark brings equal hashes together and finds, for each, the first place
it starts at; all later places are repeats, and the words they cover merge into
maximal intervals that are cut from the texts.

The hashes travel packed, one row for each task and slice of the hash range,
and a hash that a task meets often is sent once.  A passage that very many
documents share therefore costs one entry per task, not one per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Base of the polynomial; odd, so that no bits of a word's hash are lost.
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Windows that a task gathers before it sends them off.
GATHERED_WINDOWS = 2_000_000
#: Bytes of text whose windows one task compares.
SLICE_BYTES = 64 << 20
PACKED = "slice int, docs binary, counts binary, places binary, hashes binary"


def window_hashes(text: str | None, window_words: int) -> np.ndarray:
    """The hash of every window of a text, by the place of its first word."""
    words = (text or "").encode("utf-8").split()
    places = len(words) - window_words + 1
    if places <= 0:
        return np.empty(0, np.uint64)
    values = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    hashes = np.zeros(places, np.uint64)
    for shift in range(window_words):
        hashes = hashes * BASE + values[shift:shift + places]
    return hashes


def later_places(hashes: np.ndarray, docs: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which entries have the hash of an entry that starts earlier (smaller document, or earlier place)."""
    order = np.argsort(hashes, kind="stable")
    equal = hashes[order[1:]] == hashes[order[:-1]]
    shared = np.zeros(len(hashes), bool)
    shared[order[1:][equal]] = shared[order[:-1][equal]] = True
    at = np.flatnonzero(shared)
    at = at[np.lexsort((places[at], docs[at], hashes[at]))]
    new = np.diff(hashes[at], prepend=~hashes[at[:1]]) != 0
    first = at[np.flatnonzero(new)[np.cumsum(new) - 1]]
    later = np.zeros(len(hashes), bool)
    later[at] = (docs[at] != docs[first]) | (places[at] != places[first])  # a repeated row is not a repeat of itself
    return later


def planes(numbers: np.ndarray) -> bytes:
    """The numbers as bytes, lowest 16 bits of all first; the higher ones hardly vary and compress to nothing."""
    return np.ascontiguousarray(numbers.view(np.uint16).reshape(len(numbers), -1).T).tobytes()


def numbers(stored: bytes, kind: type) -> np.ndarray:
    """The numbers that ``planes`` wrote."""
    return np.frombuffer(stored, np.uint16).reshape(np.dtype(kind).itemsize // 2, -1).T.copy().view(kind).ravel()


def pack(slices: np.ndarray, docs: np.ndarray, places: np.ndarray, hashes: np.ndarray | None = None) -> pd.DataFrame:
    """One row for each slice.  Without hashes, the places are known to be repeats."""
    order = np.lexsort((places, docs, slices))
    slices, docs, places = slices[order], docs[order], places[order].astype(np.uint32)
    rows = []
    for part in np.split(np.arange(len(slices)), np.flatnonzero(np.diff(slices)) + 1) if len(slices) else ():
        ids, counts = np.unique(docs[part], return_counts=True)
        rows.append((int(slices[part[0]]), planes(ids), planes(counts.astype(np.uint32)), planes(places[part]),
                     None if hashes is None else hashes[order[part]].tobytes()))
    return pd.DataFrame(rows, columns=["slice", "docs", "counts", "places", "hashes"])


def unpack(row) -> tuple[np.ndarray, np.ndarray]:
    """Documents and places of a packed row, entry by entry."""
    return np.repeat(numbers(row.docs, np.int64), numbers(row.counts, np.uint32)), numbers(row.places, np.uint32)


def removal_intervals(docs: DataFrame, window_words: int, id_col: str, text_col: str) -> DataFrame:
    """The words to remove from each document that has any: ``(id, starts, ends)``, with disjoint intervals."""
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    # A slice is compared in the memory of one task, so larger inputs have more of them.
    slices = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // SLICE_BYTES))

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, count = [], 0
        for batch in batches:
            for doc, text in zip(batch["id"].to_numpy(), batch["text"]):
                found = window_hashes(text, window_words)
                held.append((doc, found))
                count += len(found)
                if count >= GATHERED_WINDOWS:
                    yield from send(held)
                    held, count = [], 0
        if count:
            yield from send(held)

    def send(held: list[tuple[int, np.ndarray]]) -> Iterator[pd.DataFrame]:
        sizes = [len(found) for _, found in held]
        ids = np.repeat(np.array([doc for doc, _ in held], np.int64), sizes)
        places = np.concatenate([np.arange(n) for n in sizes])
        hashes = np.concatenate([found for _, found in held])
        later = later_places(hashes, ids, places)
        first = ~later
        yield pack((hashes[first] % np.uint64(slices)).astype(np.int32), ids[first], places[first], hashes[first])
        yield pack((ids[later] % slices).astype(np.int32), ids[later], places[later])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compared = []
        for batch in batches:
            for row in batch.itertuples():
                if row.hashes is None:
                    yield pd.DataFrame([row[1:]], columns=batch.columns)
                else:
                    compared.append((np.frombuffer(row.hashes, np.uint64), *unpack(row)))
        if compared:
            hashes, ids, places = map(np.concatenate, zip(*compared))
            compared.clear()
            later = later_places(hashes, ids, places)
            yield pack((ids[later] % slices).astype(np.int32), ids[later], places[later])

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [unpack(row) for batch in batches for row in batch.itertuples()]
        if found:
            ids, places = map(np.concatenate, zip(*found))
            order = np.lexsort((places, ids))
            ids, places = ids[order], places[order].astype(np.int32)
            apart = (np.diff(ids) != 0) | (np.diff(places) > window_words)
            first, last = np.append(0, np.flatnonzero(apart) + 1), np.append(np.flatnonzero(apart), len(ids) - 1)
            ids, starts, ends = ids[first], places[first], places[last] + window_words
            each = np.flatnonzero(np.diff(ids)) + 1
            yield pd.DataFrame({"id": ids[np.append(0, each)], "starts": np.split(starts, each), "ends": np.split(ends, each)})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    return (rows.mapInPandas(gather, PACKED).repartitionById(slices, "slice")
            .mapInPandas(compare, PACKED).repartitionById(slices, "slice")
            .mapInPandas(merge, "id long, starts array<int>, ends array<int>"))


def remove_repeated_windows(docs: DataFrame, window_words: int = 20,
                            id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``: the text without repeated passages.

    A word goes if some window of ``window_words`` words covers it and the same
    words also start earlier: in a document with a smaller id, or further up in
    the same one.  Words are separated by ASCII white space and compared as
    they are; the kept ones are joined by one space.  Windows are judged on the
    texts as given, not on what is left of them.

    Null and empty texts have no words.  Ids name documents: rows that repeat
    an id with its text count as one document and fare alike.  Rows without an
    id are returned whole and make no other text a repeat.
    """
    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for text, first, last in zip(texts, starts, ends):
            words = (text or "").encode("utf-8").split()
            kept = np.ones(len(words), bool)
            for start, end in zip(first, last) if first is not None else ():
                kept[start:end] = False
            rows.append((len(words), len(words) - int(kept.sum()), b" ".join(compress(words, kept)).decode("utf-8")))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])

    intervals = removal_intervals(docs, window_words, id_col, text_col)
    joined = docs.alias("d").join(intervals.alias("p"), F.col(f"d.{id_col}") == F.col("p.id"), "left")
    return (joined.select("d.*", cut(F.col(f"d.{text_col}"), F.col("p.starts"), F.col("p.ends")).alias("_cut"))
            .select(*(F.col(f"`{c}`") for c in docs.columns if c not in ("n_words", "n_removed", "kept_text")), "_cut.*"))
