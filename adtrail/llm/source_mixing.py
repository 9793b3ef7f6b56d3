"""Mixing sources to target weights by temperature, realised as block permutations.

Each source's share of all tokens is raised to an exponent between 0 (all
sources alike) and 1 (as they are).  The exponent is narrowed down until the
weights have a wanted entropy or no source repeats more often than allowed.
Every source then gets its budget of tokens: its documents lie in blocks, each
pass over the source takes the blocks in a new random order, and the passes end
where the budget does.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.llm.storage import stored

#: Blocks that the documents of each source are dealt into.
BLOCKS = 1024
#: Exponents tried in one pass over the sources, and passes; together they settle six digits.
POINTS, ROUNDS = 16, 5


@dataclass(frozen=True)
class Mix:
    """The exponent that was found; a source with share ``p`` is read ``scale * p ** (exponent - 1)`` times."""

    exponent: float
    scale: float


def temperature(sources: DataFrame, max_repeats: float | None = None, target_entropy: float | None = None,
                budget: float | None = None) -> Mix:
    """The mix for ``sources(share)``, whose shares add up to 1.

    With ``target_entropy`` (in nats) the weights get that entropy, or the
    closest that can be had.  Otherwise the weights are as even as
    ``max_repeats`` allows.  ``budget`` is the mixed size as a multiple of the
    input; by default it is just large enough for every document to occur.
    """
    least, largest = sources.agg(F.min("share"), F.max("share")).first()

    def scale(exponent: float, total: float) -> float:
        return budget / total if budget else largest ** (1 - exponent)

    def too_even(exponent: float, total: float, logs: float) -> bool:
        if target_entropy is not None:
            return math.log(total) - exponent * logs / total > target_entropy
        return scale(exponent, total) * least ** (exponent - 1) > max_repeats * (1 + 1e-9)

    low, high, total = 0.0, 1.0, 1.0
    for round_ in range(ROUNDS):
        tried = [low + (high - low) * i / POINTS for i in range(0 if round_ == 0 else 1, POINTS)]
        power = lambda e: F.pow("share", F.lit(e))
        sums = sources.agg(*(F.sum(power(e)) for e in tried), *(F.sum(power(e) * F.log("share")) for e in tried)).first()
        even = [too_even(e, *x) for e, x in zip(tried, zip(sums[:len(tried)], sums[len(tried):]))]
        fits = even.index(False) if False in even else len(tried)
        if fits < len(tried):
            high, total = tried[fits], sums[fits]
        if fits:
            low = tried[fits - 1]
        elif round_ == 0:
            break  # even equal weights are allowed
    return Mix(high, scale(high, total))


def mix_sources(docs: DataFrame, max_repeats: float = 2.0, target_entropy: float | None = None, budget: float | None = None,
                seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The documents of the mixed corpus: id, source, ``n_tokens``, ``pass`` and ``turn``.

    A document that is read several times has a row for each ``pass``; ``turn``
    is the place of its block in that pass, so ordering by pass and turn gives
    the mixed reading order.  With the default budget every document occurs at
    least once.  No source exceeds its budget: the block in which it ends gives
    only documents that still fit.

    Tokens are words between ASCII white space, at least one a document, null
    and empty texts included.  A null source is a source like any other.  Rows
    that repeat an id are separate documents.  Without rows the mix is empty.
    """
    order = lambda *columns: F.xxhash64(*columns, F.lit(seed))
    rows = stored(docs.select(
        F.col(id_col).alias("id"), F.struct(F.col(source_col).alias("name")).alias("source"),
        F.greatest(F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(1)), F.lit(1)).cast("long").alias("n_tokens"))
        .withColumn("block", F.pmod(order("id"), F.lit(BLOCKS)).cast("int")))
    blocks = stored(rows.groupBy("source", "block").agg(F.sum("n_tokens").alias("block_tokens")))
    sizes = blocks.groupBy("source").agg(F.sum("block_tokens").alias("source_tokens"))
    total = sizes.agg(F.sum("source_tokens")).first()[0]
    shares = stored(sizes.withColumn("share", F.col("source_tokens") / F.lit(total or 1)))
    mix = temperature(shares, max_repeats, target_entropy, budget) if total else Mix(1.0, 1.0)

    repeats = F.lit(mix.scale) * F.pow("share", F.lit(mix.exponent - 1))
    budgets = shares.select("source", "source_tokens", F.round(repeats * F.col("source_tokens")).cast("long").alias("budget"))
    last = F.greatest(F.ceil(F.col("budget") / F.col("source_tokens")) - 1, F.lit(0)).cast("int")
    # At most BLOCKS rows for each source and pass.
    permuted = Window.partitionBy("source", "pass").orderBy(order("block", "pass"), "block")
    plan = (blocks.join(budgets, "source").withColumn("pass", F.explode(F.sequence(F.lit(0), last)))
            .withColumns({"turn": F.row_number().over(permuted),
                          "before": F.sum("block_tokens").over(permuted) - F.col("block_tokens")})
            .withColumn("room", F.col("budget") - F.col("pass") * F.col("source_tokens") - F.col("before"))
            .where("room > 0").select("source", "block", "pass", "turn", "room", "block_tokens"))
    taken = rows.join(plan, ["source", "block"])
    within = Window.partitionBy("source").orderBy(order("id", "pass"), "id").rowsBetween(Window.unboundedPreceding, 0)
    # One block of each source, the one in which its budget ends.
    cut = taken.where("block_tokens > room").withColumn("used", F.sum("n_tokens").over(within)).where("used <= room").drop("used")
    return (taken.where("block_tokens <= room").union(cut)
            .select(F.col("id").alias(id_col), F.col("source.name").alias(source_col), "n_tokens", "pass", "turn"))
