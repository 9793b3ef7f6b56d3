"""Ranking all documents for many search items at once.

Items share words, and often whole sets of words.  Shared sets are mined first
and become the nodes of a graph, each the sum of two others; an item is the sum
of the few nodes that are left of it.  A task then works on blocks of documents:
it scores every word once, adds up every node once, and only then the items, so
what many items have in common is computed a single time for each document.

Documents are read twice: for the statistics of the words, and for the scores.
Of each batch only the best documents of every item leave the task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Terms are stretches of ASCII letters, digits and any other than ASCII characters; only A to Z change case.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
#: Words of items that are searched for in one pass over the documents.
PASS_WORDS = 1_000_000
#: Numbers that a task holds for one block of documents (8 bytes each).
BLOCK_NUMBERS = 4_000_000


def terms_of(text: bytes | bytearray | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order, with repeats."""
    return (text or b"").translate(TERM_BYTES).split()


@dataclass
class SharingGraph:
    """Sums that items share.

    The first nodes are the ``leaves``, each a term and how often an item holds
    it.  Every later one is the sum of a pair of earlier nodes; ``levels`` lists
    these pairs so that a level only needs those before it.  Item i is the sum
    of the nodes ``parts[starts[i]:starts[i + 1]]``.
    """
    leaves: list[tuple[int, int]]
    levels: list[np.ndarray]
    parts: np.ndarray
    starts: np.ndarray

    @property
    def nodes(self) -> int:
        return len(self.leaves) + sum(map(len, self.levels))

    def item_sums(self, leaf_values: np.ndarray) -> np.ndarray:
        """The sum of each item, from one row of values for each leaf."""
        sums = np.empty((self.nodes, leaf_values.shape[1]), leaf_values.dtype)
        done = len(self.leaves)
        sums[:done] = leaf_values
        for pairs in self.levels:
            np.add(sums[pairs[:, 0]], sums[pairs[:, 1]], out=sums[done:done + len(pairs)])
            done += len(pairs)
        return np.add.reduceat(sums[self.parts], self.starts[:-1], axis=0)


def share_sums(items: list[Counter[int]]) -> SharingGraph:
    """The sharing graph of items, each given as its terms with their counts (at least one).

    The nodes of every item stand in one common order, those of most items
    first, so items with a common set of terms tend to hold it side by side.
    Neighbours that at least two items share are replaced by their sum, the most
    common ones first, until no two items share a pair.  Time and memory follow
    the number of words in the items.
    """
    spread = Counter(leaf for item in items for leaf in item.items())
    leaves = sorted(spread, key=lambda leaf: (-spread[leaf], leaf))
    number = {leaf: i for i, leaf in enumerate(leaves)}
    rows = [sorted(map(number.__getitem__, item.items())) for item in items]
    levels, nodes = [], len(leaves)
    while True:
        shared = {pair: n for pair, n in Counter(pair for row in rows for pair in pairwise(row)).items() if n > 1}
        if not shared:
            break
        sums: dict[tuple[int, int], int] = {}
        rows = [_replace_pairs(row, shared, sums, nodes) for row in rows]
        levels.append(np.array(list(sums)))
        nodes += len(sums)
    return SharingGraph(leaves, levels, np.array([n for row in rows for n in row]), np.cumsum([0, *map(len, rows)]))


def _replace_pairs(row: list[int], shared: dict[tuple[int, int], int], sums: dict[tuple[int, int], int], nodes: int) -> list[int]:
    """``row`` with shared neighbours summed up, unless the next pair is more common; new sums are numbered from ``nodes``."""
    replaced, i = [], 0
    while i < len(row):
        pair, following = tuple(row[i:i + 2]), tuple(row[i + 1:i + 3])
        if shared.get(pair, 0) > 0 and shared[pair] >= shared.get(following, 0):
            replaced.append(sums.setdefault(pair, nodes + len(sums)))
            i += 2
        else:
            replaced.append(row[i])
            i += 1
    return replaced


class Vocabulary:
    """The terms of some items, numbered, and their occurrences in documents."""

    def __init__(self, terms: Iterable[bytes]):
        self.number = {term: i for i, term in enumerate(dict.fromkeys(terms))}

    def __len__(self) -> int:
        return len(self.number)

    def count(self, texts: Iterable[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The number of terms in each text; then text, term and count for every term of the vocabulary in a text."""
        lengths, found = [], []
        for text in texts:
            terms = terms_of(text)
            lengths.append(len(terms))
            found.append(np.fromiter(map(self.number.get, terms, repeat(-1)), np.int64, len(terms)))
        lengths = np.array(lengths, np.int64)
        terms = np.concatenate(found) if found else np.empty(0, np.int64)
        rows = np.repeat(np.arange(len(lengths)), lengths)
        pairs, counts = np.unique((rows * len(self) + terms)[terms >= 0], return_counts=True)
        return lengths, pairs // len(self), pairs % len(self), counts


def term_statistics(texts: DataFrame, vocabulary: Vocabulary) -> tuple[int, int, np.ndarray]:
    """Documents with a term, their terms with repeats, and for each term of the vocabulary the documents that hold it."""
    size = len(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size + 2, np.int64)  # behind the terms: documents, and all their terms
        for batch in batches:
            lengths, _, terms, _ = vocabulary.count(batch["text"].to_pylist())
            totals[:size] += np.bincount(terms, minlength=size)
            totals[size:] += np.count_nonzero(lengths), lengths.sum()
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"place": held, "n": totals[held]})

    totals = np.zeros(size + 2, np.int64)
    for place, n in texts.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        totals[place] = n
    return int(totals[size]), int(totals[size + 1]), totals[:size]


def _best_rows(items: np.ndarray, rows: np.ndarray, scores: np.ndarray, order: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` best entries of each item; ``order`` decides between equal scores."""
    best = np.lexsort((order[rows], -scores, items))
    starts = np.flatnonzero(np.diff(items[best], prepend=-1))
    rank = np.arange(len(best)) - np.repeat(starts, np.diff(np.append(starts, len(best))))
    return best[rank < k]


def _search_pass(docs: DataFrame, items: list[tuple[object, list[bytes]]], item_type: DataType, first_item: int, k: int) -> DataFrame:
    """The best documents of each batch for ``items``: ``(item_no, item_id, id, score)``."""
    vocabulary = Vocabulary(term for _, terms in items for term in terms)
    documents, all_terms, holders = term_statistics(docs, vocabulary)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    graph = share_sums([Counter(vocabulary.number[term] for term in terms) for _, terms in items])
    leaf_terms, leaf_counts = np.array(graph.leaves, np.int64).T
    block = max(1, BLOCK_NUMBERS // graph.nodes)
    names = pa.array([name for name, _ in items], to_arrow_type(item_type))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_id = pc.sort_indices(batch["id"]).to_numpy()  # nulls last
            order = np.empty(len(by_id), np.int64)
            order[by_id] = np.arange(len(by_id))
            best = np.empty((3, 0), np.int64)  # item, row, score
            least = np.ones(len(names), np.int64)
            for start in range(0, batch.num_rows, block):
                lengths, rows, terms, counts = vocabulary.count(batch["text"].slice(start, block).to_pylist())
                norms = 25 + 75 * lengths * documents // max(all_terms, 1)
                values = np.zeros((len(vocabulary), len(lengths)), np.int64)
                values[terms, rows] = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * norms[rows]))
                scores = graph.item_sums(values[leaf_terms] * leaf_counts[:, None])
                hits = np.nonzero(scores >= least[:, None])
                best = np.hstack([best, np.vstack([hits[0], hits[1] + start, scores[hits]])])
                best = best[:, _best_rows(*best, order, k)]
                full = np.flatnonzero(np.bincount(best[0], minlength=len(names)) == k)
                least[full] = best[2][np.searchsorted(best[0], full, side="right") - 1]
            yield pa.RecordBatch.from_arrays([pa.array(best[0] + first_item), names.take(pa.array(best[0])),
                                              batch["id"].take(pa.array(best[1])), pa.array(best[2])],
                                             ["item_no", "item_id", "id", "score"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(search, f"item_no long, item_id {item_type.simpleString()}, id {id_type}, score long")


def _parts(rows: Iterable[tuple[object, bytes | None]]) -> Iterator[list[tuple[object, list[bytes]]]]:
    """Items that have terms, in parts of at most PASS_WORDS terms or of one item."""
    part, words = [], 0
    for name, text in rows:
        terms = terms_of(text)
        if part and words + len(terms) > PASS_WORDS:
            yield part
            part, words = [], 0
        if terms:
            part.append((name, terms))
            words += len(terms)
    if part:
        yield part


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for each item: item id, ``rank`` from 1, document id and ``score``.

    The score is BM25 in whole numbers.  With N documents that have a term, L
    terms in all of them and n in one of them, a term in df documents weighs
    w = floor(1000 ln((2N + 2) / (2 df + 1))); each time an item holds it, a
    document that has it tf times gains w * (10^9 tf div (1000 tf + 8 m)),
    where m = 25 + 75 n N div L.  Only scores above 0 are ranked.  Equal ones go
    by ascending id, rows without an id last.

    Null and empty texts have no terms: such documents match nothing and such
    items get no rows.  Every row is a document of its own, also if it repeats
    another.  Repeated rows of ``items`` count once; items that share an id but
    not a text are ranked one by one.  Items come to the driver in parts of at
    most PASS_WORDS words (or one item), and each part costs two passes over the
    documents.
    """
    item_type = items.schema[item_col].dataType
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    nothing = texts.where("false").select(F.lit(0).cast("long").alias("item_no"), F.lit(None).cast(item_type).alias("item_id"),
                                          "id", F.lit(0).cast("long").alias("score"))
    passes, first = [nothing], 0
    for part in _parts(items.select(item_col, F.col(item_text_col).cast("binary")).distinct().toLocalIterator()):
        passes.append(_search_pass(texts, part, item_type, first, k))
        first += len(part)
    best = reduce(DataFrame.union, passes)
    ranking = Window.partitionBy("item_no").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return (best.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= k)
            .select(F.col("item_id").alias(item_col), "rank", F.col("id").alias(id_col), "score"))
