"""Quality rules: fixed limits on a text's statistics, then robust outliers.

Documents that pass the fixed limits are compared with others of their language
and source.  The centre and spread of each group are minimum-covariance-
determinant estimates, which a minority of odd documents cannot move.  The fewer
documents a group has, the more its estimate leans on that of its language.  A
document goes if its Mahalanobis distance from the centre is too large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.llm.storage import stored

SPACE = r"[\x20\x09-\x0D]+"
NO_SPACE = r"[^\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"
#: Parts that a group of documents is joined in.
SALTS = 64
#: Documents that the estimate of a language counts as, beside those of a group.
LANGUAGE_WEIGHT = 50
#: Words in the windows whose repetition is counted.
WINDOW = 8
#: Chi-square with four degrees of freedom, one for each transformed statistic: median and 99.99 % point.
MEDIAN_DISTANCE, CUTOFF = 3.3567, 23.513
#: Transformed statistics with the spread that each is always granted, so that a
#: statistic which hardly varies in a group does not condemn small departures.
TRANSFORMED = {
    "word_length": ("ln(word_chars / n_words)", 0.15),
    "symbol_rate": ("log1p(100 * n_symbols / n_words)", 0.4),
    "dup_line_rate": ("log1p(100 * n_dup_lines / n_words)", 0.5),
    "repeat_rate": ("sqrt(n_repeat_words / n_words)", 0.15),
}


def text_statistics(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    Words are separated by ASCII white space; null texts have none.  Repeated
    words are those inside a window of WINDOW words that occurs at least twice
    in the text, its first occurrence included.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NO_SPACE))
    frame = docs.withColumns({
        "_words": F.array_remove(F.split(text, SPACE), ""),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "_lines": lines,
    }).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_hashes": F.transform("_words", lambda word: F.xxhash64(word)),
    }).drop("_words", "_lines")

    # Hashes of longer and longer windows, each made from two hashes of shorter ones that cover it.
    covered = 1
    while covered < WINDOW:
        shift = min(covered, WINDOW - covered)
        count = F.greatest(F.size("_hashes") - shift, F.lit(0))
        frame = frame.withColumn("_hashes", F.zip_with(F.slice("_hashes", 1, count), F.slice("_hashes", shift + 1, count),
                                                       lambda a, b: F.xxhash64(a, b)))
        covered += shift

    # Texts without a repeated window, nearly all, stop here; the others sort their windows by hash.
    repeats = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    placed = F.transform("_hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("place")))
    frame = frame.withColumn("_sorted", F.when(repeats, F.sort_array(placed))).drop("_hashes")
    same = lambda i, j: F.get("_sorted", i)["hash"].eqNullSafe(F.get("_sorted", j)["hash"])
    starts = F.filter("_sorted", lambda _, i: same(i, i - 1) | same(i, i + 1))
    frame = frame.withColumn("_starts", F.sort_array(F.transform(starts, lambda w: w["place"]))).drop("_sorted")
    after = F.slice("_starts", 2, F.greatest(F.size("_starts"), F.lit(0)))
    gains = F.zip_with("_starts", after, lambda a, b: F.coalesce(F.least(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    total = F.aggregate(gains, F.lit(0), lambda a, b: a + b)
    return frame.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long")).drop("_starts")


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with the columns of their group.  Each group is met in SALTS places, so none gathers in one task."""
    spread = groups.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.withColumn("salt", F.pmod(F.xxhash64("id", "word_chars"), F.lit(SALTS)).cast("int")).join(spread, ["group", "salt"]).drop("salt")


def _distance(centre: str = "c", spread: str = "l") -> Column:
    """Squared Mahalanobis distance from the columns of a group's centre and Cholesky factor."""
    solved: list[Column] = []
    for i, name in enumerate(TRANSFORMED):
        rest = F.col(name) - F.col(f"{centre}{i}")
        for j, z in enumerate(solved):
            rest = rest - F.col(f"{spread}{i}{j}") * z
        solved.append(rest / F.col(f"{spread}{i}{i}"))
    return sum((z * z for z in solved[1:]), solved[0] * solved[0])


def _factored(estimates: DataFrame, widened: bool = True) -> DataFrame:
    """Cholesky factors ``l..`` of the covariances ``s..``, each diagonal ``widened`` by its granted spread."""
    floors = [floor if widened else 0.0 for _, floor in TRANSFORMED.values()]
    for i in range(len(floors)):
        for j in range(i + 1):
            rest = F.coalesce(f"s{i}{j}", F.lit(0.0)) + (floors[i] ** 2 if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            estimates = estimates.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    return estimates.drop(*(c for c in estimates.columns if c.startswith("s") and c[1:].isdigit()))


def robust_estimates(rows: DataFrame, steps: int = 3) -> DataFrame:
    """The size ``n``, robust centre ``c..`` and covariance ``s..``, granted spreads included, of each ``group``.

    Starts from medians and quartiles.  Each step takes the half of a group that
    is closest to its centre and estimates centre and covariance from that half,
    which lowers the determinant of the covariance every time.
    """
    names = list(TRANSFORMED)
    quartiles = rows.groupBy("group").agg(*(F.percentile_approx(n, [0.25, 0.5, 0.75], 1000).alias(n) for n in names))
    groups = quartiles.select("group", *(F.col(n)[1].alias(f"c{i}") for i, n in enumerate(names)),
                              *((F.pow((F.col(n)[2] - F.col(n)[0]) / 1.349, 2) if i == j else F.lit(0.0)).alias(f"s{i}{j}")
                                for i, n in enumerate(names) for j in range(i + 1)))
    for _ in range(steps):
        placed = _with_group(rows, stored(_factored(groups))).withColumn("distance", _distance())
        halves = stored(placed.groupBy("group").agg(F.percentile_approx("distance", 0.5, 1000).alias("half")))
        groups = (_with_group(placed, halves).where("distance <= half").groupBy("group")
                  .agg(*(F.avg(n).alias(f"c{i}") for i, n in enumerate(names)),
                       *(F.covar_pop(a, b).alias(f"s{i}{j}") for i, a in enumerate(names) for j, b in enumerate(names[:i + 1]))))
    groups = stored(groups)
    placed = _with_group(rows, stored(_factored(groups))).withColumn("distance", _distance())
    # A half's covariance is too small for the whole; the median distance tells by how much.
    scales = placed.groupBy("group").agg(F.count("*").alias("n"), F.greatest(
        F.percentile_approx("distance", 0.5, 1000) / MEDIAN_DISTANCE, F.lit(1.0)).alias("scale"))
    floors = [floor for _, floor in TRANSFORMED.values()]
    return groups.join(scales, "group").select("group", "n", *(f"c{i}" for i in range(len(names))), *(
        (F.col("scale") * (F.coalesce(f"s{i}{j}", F.lit(0.0)) + (floors[i] ** 2 if i == j else 0.0))).alias(f"s{i}{j}")
        for i in range(len(names)) for j in range(i + 1)))


def robust_distances(rows: DataFrame) -> DataFrame:
    """``rows`` with ``distance``, squared, from the robust centre of their ``group``, a struct of language and source.

    Every group and every language is estimated by itself.  A group of n
    documents is measured by the mean of its own estimate, with weight n, and
    that of its language, with weight LANGUAGE_WEIGHT.
    """
    whole = F.struct(F.col("group.lang"), F.lit(None).cast("string").alias("source"), F.lit(True).alias("whole"))
    own = F.struct(F.col("group.lang"), F.col("group.source"), F.lit(False).alias("whole"))
    estimates = stored(robust_estimates(stored(rows.select(F.explode(F.array(own, whole)).alias("group"), "id", "word_chars", *TRANSFORMED))))
    numbers = [c for c in estimates.columns if c not in ("group", "n")]
    languages = estimates.where("group.whole").select(F.col("group.lang").alias("of_lang"), *(F.col(c).alias(f"of_{c}") for c in numbers))
    weight = F.col("n") / (F.col("n") + LANGUAGE_WEIGHT)
    mixed = (estimates.where("not group.whole").join(languages, F.col("group.lang").eqNullSafe(F.col("of_lang")))
             .select(F.struct("group.lang", "group.source").alias("group"),
                     *((weight * F.col(c) + (1 - weight) * F.col(f"of_{c}")).alias(c) for c in numbers)))
    return _with_group(rows, stored(_factored(mixed, widened=False))).withColumn("distance", _distance()).select(*rows.columns, "distance")


def judge_quality(docs: DataFrame, min_words: int = 20, max_repeat_percent: int = 30,
                  id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """One row per row of ``docs``: its id, the text statistics, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` per cent of them in repeated windows.  Others are kept
    unless their distance is beyond CUTOFF.  A null language or source is a value
    like any other.  Null and empty texts fail.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.struct(F.col(lang_col).cast("string").alias("lang"), F.col(source_col).cast("string").alias("source")).alias("group"), F.col(text_col).alias("_text"))
    counted = text_statistics(rows, F.col("_text")).drop("_text").withColumn(
        "base_failed", (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    counted = stored(counted)
    passed = counted.where("not base_failed").withColumns({name: F.expr(rule) for name, (rule, _) in TRANSFORMED.items()})
    judged = robust_distances(stored(passed))
    shown = ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return (judged.select(*shown, "distance").unionByName(counted.where("base_failed").select(*shown), allowMissingColumns=True)
            .withColumn("kept", F.coalesce(F.col("distance") <= CUTOFF, F.lit(False))).withColumnRenamed("id", id_col))
