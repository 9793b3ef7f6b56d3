"""Near-duplicate documents by SimHash, linked with a binary trie self-join.

Every text gets a 64-bit fingerprint: the majority vote, bit by bit, of the
XXH64 hashes of its word shingles.  Documents whose fingerprints differ in at
most ``max_bits`` bits are linked, and linked documents form components.

The join runs on different fingerprints only, so copies cost nothing.  With
``max_bits + 1`` blocks, two linked fingerprints agree on at least one
block; each fingerprint is therefore sent once per block to the subtree of a
binary trie that starts with that block.  Inside a task, pairs of trie nodes
are walked together from the top, one bit a level: the differing bits add up,
and a pair is dropped as soon as they exceed the budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.llm.components import connect, connected_components
from adtrail.llm.storage import stored

BITS = 64
HASH_SEED = 42
#: Hashes voted on at once, and node pairs walked at once; both only bound memory.
VOTE_ROWS = 1 << 16
WALK_PAIRS = 1 << 20
#: Fingerprints of one subtree that are walked at once; larger subtrees are dealt out in parts.
SUBTREE_ROWS = 50_000
#: Fingerprints that a task gathers, in whole subtrees, before it walks them.
TASK_ROWS = 200_000


def fingerprint_text(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text as an unsigned number; zero without words.

    A-Z are lower-cased and words are separated by ASCII white space.  Repeated
    shingles vote each time; a text shorter than a shingle votes as a whole.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    count = len(words) - size + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, count)
    votes = np.zeros(BITS, np.int64)
    for start in range(0, count, VOTE_ROWS):
        part = hashes[start:start + VOTE_ROWS]
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(votes * 2 > count, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The fingerprint of a text column as a signed 64-bit number."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint_text(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))
    return of(text)


def walk_pairs(keys: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in ``keys`` that differ in at most ``max_bits`` bits.

    ``keys[starts[i]:ends[i]]`` are the sorted, different numbers of one subtree.
    Node pairs are ranges of positions; a level splits both nodes at one bit.
    """
    # ones[bit] counts set bits before each position, which gives the split of any node at once.
    whole = np.stack([starts, ends, starts, ends, np.zeros_like(starts)])
    stack = [(BITS - 1, whole)]
    ones_at: dict[int, np.ndarray] = {}

    def split(bit: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        if bit not in ones_at:
            ones_at[bit] = np.concatenate([[0], np.cumsum((keys >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        return high - (ones_at[bit][high] - ones_at[bit][low])

    while stack:
        bit, pairs = stack.pop()
        a_low, a_high, b_low, b_high, diff = pairs
        single = (a_high - a_low == 1) & (b_high - b_low == 1)
        if single.any():
            left, right = a_low[single], b_low[single]
            near = np.bitwise_count(keys[left] ^ keys[right]) <= max_bits
            near &= left != right
            if near.any():
                yield left[near], right[near]
            pairs = pairs[:, ~single]
            a_low, a_high, b_low, b_high, diff = pairs
        if bit < 0 or not len(a_low):
            continue
        if len(a_low) > WALK_PAIRS:
            half = len(a_low) // 2
            stack += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        a_mid, b_mid = split(bit, a_low, a_high), split(bit, b_low, b_high)
        apart = a_low != b_low  # a node paired with itself gives its mixed pair once
        below = np.concatenate([
            np.stack([a_low, a_mid, b_low, b_mid, diff]),
            np.stack([a_mid, a_high, b_mid, b_high, diff]),
            np.stack([a_low, a_mid, b_mid, b_high, diff + 1]),
            np.stack([a_mid, a_high, b_low, b_mid, diff + 1])[:, apart],
        ], axis=1)
        kept = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= max_bits)
        stack.append((bit - 1, below[:, kept]))


def link_subtrees(subtree: np.ndarray, keys: np.ndarray, max_bits: int) -> pd.DataFrame:
    """Links inside each subtree, thinned to one per fingerprint: ``a`` to the first of its group, ``b``."""
    order = np.lexsort((keys, subtree))
    subtree, keys = subtree[order], keys[order]
    starts = np.flatnonzero(np.diff(subtree, prepend=subtree[:1] - 1))
    ends = np.append(starts[1:], len(keys))
    labels = np.arange(len(keys))
    for left, right in walk_pairs(keys, starts, ends, max_bits):
        labels = connect(labels, left, right)
    tied = np.flatnonzero(labels != np.arange(len(keys)))
    return pd.DataFrame({"a": keys[tied].view(np.int64), "b": keys[labels[tied]].view(np.int64)})


def _subtrees(prints: DataFrame, max_bits: int) -> DataFrame:
    """``prints(fingerprint)`` once for each of its blocks: (subtree, fingerprint).

    A subtree is named by a hash; two that share a name are walked together,
    which changes no link.  A subtree of more than SUBTREE_ROWS fingerprints is
    cut into parts, and each pair of parts becomes a subtree of its own.
    """
    bounds = [BITS * i // (max_bits + 1) for i in range(max_bits + 2)]
    blocks = F.array(*(F.struct(F.lit(start).alias("start"),
                                F.shiftrightunsigned("fingerprint", start)
                                .bitwiseAND((1 << (end - start)) - 1).alias("value"))
                       for start, end in zip(bounds, bounds[1:])))
    nodes = prints.select("fingerprint", F.explode(blocks).alias("block"))
    large = (nodes.groupBy("block").count().where(F.col("count") > SUBTREE_ROWS)
             .select("block", F.ceil(F.col("count") / SUBTREE_ROWS).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda other: F.struct(F.least(part, other), F.greatest(part, other)))
    return (nodes.join(large, "block", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
            .select("block", "fingerprint", F.explode(pairs).alias("pair"))
            .select(F.xxhash64("block", "pair").alias("subtree"), "fingerprint"))


def linked_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that join all of ``prints(fingerprint)`` within ``max_bits`` bits of each other.

    Fingerprints must differ.  Not every near pair is returned, but every near
    pair is connected through the links.
    """
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows < TASK_ROWS:
                continue
            frame = pd.concat(held)
            last = frame["subtree"].to_numpy() == frame["subtree"].iloc[-1]  # may go on in the next batch
            held, rows = [frame[last]], int(last.sum())
            yield of(frame[~last])
        if rows:
            yield of(pd.concat(held))

    def of(frame: pd.DataFrame) -> pd.DataFrame:
        return link_subtrees(frame["subtree"].to_numpy(), frame["fingerprint"].to_numpy().view(np.uint64), max_bits)

    dealt = _subtrees(prints, max_bits).repartition("subtree").sortWithinPartitions("subtree")
    return dealt.mapInPandas(walk, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (signed) and ``component_id``.

    ``component_id`` is the smallest id that links reach, the row's own
    included.  Null and empty texts have fingerprint zero and are linked like
    any other; rows that repeat an id are all returned; null ids never name a
    component unless it has no other.  Other columns are not read.
    """
    prints = stored(docs.select(F.col(id_col).alias("id"),
                                fingerprint(F.col(text_col), shingle_words).alias("fingerprint")))
    firsts = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first")))
    roots = connected_components(linked_fingerprints(firsts.select("fingerprint"), max_bits))
    members = (firsts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .withColumn("root", F.coalesce("root", "fingerprint")))
    # Stored, so that the last join deals out both sides itself and can split up very many copies of one text.
    components = stored(members.join(members.groupBy("root").agg(F.min("first").alias("component_id")), "root")
                        .select("fingerprint", "component_id"))
    return (prints.join(components, "fingerprint")
            .select(F.col("id").alias(id_col), "fingerprint", "component_id"))
