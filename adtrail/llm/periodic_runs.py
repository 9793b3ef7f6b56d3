"""Finding stretches of text that repeat with a short period, on a compressed text.

The words of a document are compressed with Re-Pair: two symbols that stand
side by side more than once become one new symbol, over and over, and what is
left is joined in pairs up to a single symbol.  Every run of words crosses the
boundary between the halves of some symbol, so it is found by looking around
that boundary, once for each symbol however often the text holds it.  The runs
are then carried to all places where their symbols stand, and pieces of the
same run merge.

Symbols of many documents are handled together in arrays, so the work for a
word is a few array operations.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words, of one or more documents, that are compressed together (a longer document is taken whole).
GROUP_WORDS = 400_000
#: Rounds of replacing repeated pairs; what they leave repeated costs time, not runs.
ROUNDS = 40
#: Boundaries and periods that are looked at together.
TRIED_TOGETHER = 2_000_000
#: The fewest words of a run, and the fewest periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
# A run equals itself one period on for at least 16 words, so for 8 on one side of any place within it.
SIDE = min(LEAST_WORDS * (LEAST_PERIODS - 1) // LEAST_PERIODS, LEAST_WORDS) // 2


class Grammar:
    """Symbols of compressed texts.

    The first are words; each later one has a ``left`` and a ``right`` half.
    ``length`` counts a symbol's words and ``place`` is where it stands first.
    ``levels`` lists where each round's symbols begin, ``roots`` the symbol and
    place of every whole text.
    """

    def __init__(self, words: np.ndarray, starts: np.ndarray):
        """``words`` of all texts, numbered so that no two texts share a number; ``starts`` of the texts among them."""
        self.words = words
        self.size = int(words.max(initial=-1)) + 1
        room = self.size + len(words)  # every later symbol joins at least two, and there are no more to join than words
        self.length, self.place = np.ones(room, np.int64), np.zeros(room, np.int64)
        self.left, self.right = np.full(room, -1), np.full(room, -1)
        self.levels = [self.size]
        self._rules = np.empty((2, 0), np.int64)  # pairs, sorted, and their symbols
        text = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(words))))
        row, at = words, np.arange(len(words))
        maybe = np.ones(len(row), bool)  # places whose pair may be repeated: a pair that is not now never will be
        ready = []
        for _ in range(ROUNDS):
            inner = np.flatnonzero(maybe[:-1] & (text[:-1] == text[1:]))
            pairs = (row[inner] << 32) | row[inner + 1]
            _, kind, counts = np.unique(pairs, return_inverse=True, return_counts=True)
            repeated = counts[kind] > 1
            if not repeated.any():
                break
            inner, pairs, kind, n = inner[repeated], pairs[repeated], kind[repeated], counts[kind[repeated]]
            taken = self._taken(inner, n * len(row) + kind)
            busy = np.zeros(len(starts), bool)
            busy[text[inner]] = True
            maybe = np.zeros(len(row), bool)
            maybe[inner] = True
            row, at, text, stays, joined = self._replace(row, at, text, inner[taken], pairs[taken], shared=True)
            maybe = maybe[stays] | joined | np.append(joined[1:], False)
            busy = busy[text]
            if 2 * np.count_nonzero(busy) < len(row):  # the other texts have no repeated pair left
                ready.append((row[~busy], at[~busy], text[~busy]))
                row, at, text, maybe = row[busy], at[busy], text[busy], maybe[busy]
        row, at, text = map(np.concatenate, zip(*ready, (row, at, text)))
        order = np.argsort(at, kind="stable")
        row, at, text = row[order], at[order], text[order]
        while len(row) > len(np.unique(text)):
            number = np.arange(len(text)) - np.searchsorted(text, text)
            taken = np.flatnonzero((number[:-1] % 2 == 0) & (text[:-1] == text[1:]))
            row, at, text, *_ = self._replace(row, at, text, taken, (row[taken] << 32) | row[taken + 1], shared=False)
        self.roots = row, at
        self.length, self.place, self.left, self.right = (a[:self.size] for a in (self.length, self.place, self.left, self.right))

    @staticmethod
    def _taken(places: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Which of the repeated pairs at ``places`` are replaced: those that rank above both neighbours, and every other one of a repeated word."""
        next_to = np.diff(places) == 1
        before, after = np.append(0, np.where(next_to, rank[:-1], 0)), np.append(np.where(next_to, rank[1:], 0), 0)
        number = np.arange(len(places))
        offset = number - np.maximum.accumulate(np.where(before != rank, number, 0))
        return np.flatnonzero((offset % 2 == 0) & (before <= rank) & (after <= rank))

    def _replace(self, row, at, text, taken, pairs, shared: bool):
        """The texts with the pairs at ``taken`` joined; also which of the old places stay, and which new ones are joined."""
        symbol = np.arange(len(pairs)) + self.size
        new = np.arange(len(pairs))
        if shared:
            known, first, inverse = np.unique(pairs, return_index=True, return_inverse=True)
            found = np.searchsorted(self._rules[0], known)
            old = np.append(self._rules[0], -1)[found] == known
            number = np.cumsum(~old) - 1 + self.size
            number[old] = self._rules[1][found[old]]
            symbol, new = number[inverse], first[~old]
            rules = np.hstack([self._rules, np.vstack([known[~old], number[~old]])])
            self._rules = rules[:, np.argsort(rules[0], kind="stable")]
        made = slice(self.size, self.size + len(new))
        left, right = row[taken[new]], row[taken[new] + 1]
        self.left[made], self.right[made], self.place[made] = left, right, at[taken[new]]
        self.length[made] = self.length[left] + self.length[right]
        self.size = made.stop
        self.levels.append(self.size)
        row, stays, joined = row.copy(), np.ones(len(row), bool), np.zeros(len(row), bool)
        row[taken], joined[taken], stays[taken + 1] = symbol, True, False
        return row[stays], at[stays], text[stays], stays, joined[stays]


def _equal_words(words: np.ndarray, a: int, b: int, most: int, step: int) -> int:
    """How many words, at most ``most``, are the same from ``a`` and from ``b`` on, going right (``step`` 1) or left (-1)."""
    equal, size = 0, 32
    while equal < most:
        size = min(2 * size, most - equal)
        if step > 0:
            differ = words[a + equal:a + equal + size] != words[b + equal:b + equal + size]
        else:
            differ = (words[a - equal - size:a - equal] != words[b - equal - size:b - equal])[::-1]
        if differ.any():
            return equal + int(differ.argmax())
        equal += size
    return equal


def crossing_runs(grammar: Grammar) -> np.ndarray:
    """Runs across the boundary of each symbol's halves, as rows of symbol, start within it, length and period."""
    words = grammar.words
    # A hash of the SIDE words from each place on; equal ones only mark places for a closer look.
    padded = np.append(words, np.zeros(SIDE, np.int64)).astype(np.uint64)
    side = np.zeros(len(words), np.uint64)
    for i in range(SIDE):
        side = side * np.uint64(0x9E3779B97F4A7C15) + padded[i:i + len(words)]
    symbols = np.flatnonzero(grammar.length >= LEAST_WORDS)
    symbols = symbols[grammar.left[symbols] >= 0]
    periods = grammar.length[symbols] // LEAST_PERIODS
    found = []
    for part in np.split(symbols, np.searchsorted(np.cumsum(periods), np.arange(TRIED_TOGETHER, periods.sum(), TRIED_TOGETHER))):
        tried = grammar.length[part] // LEAST_PERIODS
        each = np.repeat(np.arange(len(part)), tried)
        period = np.arange(len(each)) - np.repeat(np.cumsum(tried) - tried, tried) + 1
        low, high = grammar.place[part][each], (grammar.place[part] + grammar.length[part])[each]
        middle = low + grammar.length[grammar.left[part]][each]
        # The words around the boundary are the same one period later, or one period earlier.
        for anchor in (middle, middle - period):
            right = _same(side, anchor, anchor + period, low, high - period - SIDE)
            left = _same(side, anchor - SIDE, anchor - SIDE + period, low, high - period - SIDE)
            likely = np.flatnonzero(right | left)
            found.append(np.vstack([part[each[likely]], period[likely], anchor[likely], right[likely]]))
    runs: list[tuple[int, int, int, int]] = []
    if not found:
        return np.empty((0, 4), np.int64)
    candidates = np.hstack(found)
    candidates = candidates[:, np.lexsort(candidates[1::-1])].T.tolist()
    current, own = -1, []
    for symbol, period, anchor, right in candidates:
        if symbol != current:
            current, own = symbol, []
            low, high = int(grammar.place[symbol]), int(grammar.place[symbol] + grammar.length[symbol])
        seen = anchor if right else anchor - SIDE
        # Within a run, every multiple of its period fits too and gives the same run again.
        if any(period % q == 0 and start <= seen and seen + period + SIDE <= end for start, end, q in own):
            continue
        start = anchor - _equal_words(words, anchor, anchor + period, anchor - low, -1)
        end = anchor + period + _equal_words(words, anchor, anchor + period, high - anchor - period, 1)
        if end - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
            own.append((start, end, period))
            runs.append((symbol, start - low, end - start, period))
    return np.array(runs, np.int64).reshape(-1, 4)


def _same(side: np.ndarray, a: np.ndarray, b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether SIDE words from ``a`` and from ``b`` on look the same, for places from ``low`` to ``high``."""
    inside = (a >= low) & (a <= high)
    inside[inside] = side[a[inside]] == side[b[inside]]
    return inside


def all_runs(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Every maximal run in the texts, as rows of start, length and period, in this order.

    A run has LEAST_WORDS words and LEAST_PERIODS periods at least; its period is the smallest it has.
    """
    grammar = Grammar(words, starts)
    runs = crossing_runs(grammar)
    own = np.searchsorted(runs[:, 0], np.arange(len(grammar.length) + 1))  # runs come sorted by symbol
    holds = np.diff(own) > 0
    for first, end in zip(grammar.levels, grammar.levels[1:]):
        holds[first:end] |= holds[grammar.left[first:end]] | holds[grammar.right[first:end]]
    carried = [np.empty((3, 0), np.int64)]
    symbol, at = grammar.roots
    while len(symbol):
        symbol, at = symbol[holds[symbol]], at[holds[symbol]]
        n = own[symbol + 1] - own[symbol]
        run = np.repeat(own[symbol] - np.cumsum(n) + n, n) + np.arange(n.sum())
        start = np.repeat(at, n) + runs[run, 1]
        carried.append(np.vstack([runs[run, 3], start, start + runs[run, 2]]))
        left, right = grammar.left[symbol], grammar.right[symbol]
        symbol, at = np.append(left, right), np.append(at, at + grammar.length[left])
        symbol, at = symbol[symbol >= 0], at[symbol >= 0]
    period, start, end = np.hstack(carried)
    # Pieces of one run overlap by a period at least.
    order = np.lexsort((start, period))
    period, start, end = period[order], start[order], end[order]
    reach = np.maximum.accumulate(period * (len(words) + 1) + end) - period * (len(words) + 1)
    begins = np.flatnonzero(np.append(True, (np.diff(period) > 0) | (start[1:] > reach[:-1] - period[1:]))[:len(start)])
    ends = np.append(begins[1:], len(start))[:len(begins)] - 1
    merged = np.vstack([start[begins], reach[ends] - start[begins], period[begins]])
    merged = merged[:, np.lexsort(merged[::-1])]
    return merged[:, np.append(True, (np.diff(merged[:2]) != 0).any(axis=0))[:merged.shape[1]]].T


def _texts_with_runs(texts: list[bytes | None]) -> Iterator[tuple[int, list[dict[str, int]], bytes]]:
    """For each text its number of words, its runs, and its words with every run cut down to one period."""
    numbered, starts, split = [], [], []
    used = size = 0
    for text in texts:
        words = (text or b"").split()
        number: defaultdict[bytes, int] = defaultdict(count(used).__next__)
        numbered.append(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
        split.append(words)
        starts.append(size)
        used, size = used + len(number), size + len(words)
    runs = all_runs(np.concatenate(numbered), np.array([s for s, w in zip(starts, split) if w], np.int64))
    firsts = np.searchsorted(runs[:, 0], [*starts, size]) if len(runs) else np.zeros(len(starts) + 1, int)
    for i, (begin, words) in enumerate(zip(starts, split)):
        own = runs[firsts[i]:firsts[i + 1]] - [begin, 0, 0] if firsts[i + 1] > firsts[i] else ()
        kept = words
        if len(own):
            keep = np.ones(len(words), bool)
            for start, length, period in own:
                keep[start + period:start + length] = False
            kept = compress(words, keep)
        yield len(words), [dict(zip(("start", "length", "period"), map(int, run))) for run in own], b" ".join(kept)


RUNS = "array<struct<start: long, length: long, period: long>>"


def find_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n_words``, ``runs`` and ``collapsed_text``.

    A run is a stretch of words that repeats with a period: words one period
    apart are the same.  It has at least LEAST_WORDS words and LEAST_PERIODS
    periods, cannot be extended, and its period is the smallest it has.  Runs
    are given by start (word number from 0), length and period, in this order.
    ``collapsed_text`` is the text without what runs repeat: of every run the
    first period stays, words joined by one space.

    Words are separated by ASCII white space and compared as they are.  Null and
    empty texts have none.  Every row is judged by itself.  Other columns are
    not read.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch["size"])
            group = (np.cumsum(sizes) - sizes) // (6 * GROUP_WORDS)  # about six bytes a word
            for part in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(group)) + 1):
                rows = batch.slice(part[0], len(part)) if len(part) else batch
                if not rows.num_rows:
                    continue
                n_words, runs, texts = zip(*_texts_with_runs(rows["text"].to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [rows["id"], pa.array(n_words, pa.int64()), pa.array(runs, run_type), pa.array(texts, pa.string())],
                    ["id", "n_words", "runs", "collapsed_text"])

    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    text = F.col(text_col).cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("size"))
    id_type = docs.schema[id_col].dataType.simpleString()
    return (rows.mapInArrow(search, f"id {id_type}, n_words long, runs {RUNS}, collapsed_text string")
            .withColumnRenamed("id", id_col))


def summarize_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The number of runs of every document, the one with most periods, and digests of the runs and of the collapsed text.

    Of runs with equally many periods the first counts, then the one with the
    shorter period.  ``exponent_milli`` is that number of periods in thousandths.
    Documents without runs have nulls there.  ``runs_sha256`` covers one line
    ``start,length,period`` for each run.
    """
    # Quotients of whole numbers below 2^26 differ as doubles whenever they differ at all.
    ranked = F.array_min(F.transform("runs", lambda run: F.struct(
        (-run["length"] / run["period"]).alias("order"), run["start"].alias("start"), run["period"].alias("period"), run["length"].alias("length"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return (find_periodic_runs(docs, id_col, text_col).withColumn("best", ranked)
            .select(id_col, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256")))
