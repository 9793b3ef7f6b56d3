"""Finding phrases of given items in documents through a positional inverted index.

The index lists, for every word that the items use, where each document holds
it.  A phrase is looked up from its rarest words: the positions of each are
shifted back to where the phrase would begin, and only beginnings that all of
them agree on are looked at further.  Common words are thus hardly ever read.
What is left is compared with the document's own words, so every match is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.llm.exact_dedup import normalized
from adtrail.llm.storage import written

#: What separates words in lower-cased text: all ASCII characters but letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: How many of a phrase's words, the rarest ones, are looked up in the index.
PROBES = 2


def words_of(text: Column) -> Column:
    """The words of a text in order, A to Z in lower case; null has none."""
    return F.array_remove(F.split(normalized(text), BETWEEN_WORDS), "")


def _row_key(id_col: str, text_col: str) -> Column:
    """Tells documents apart.  Should two ever share a key, each is still compared with its own words."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def phrases_of(items: DataFrame, window_words: int, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Every window of ``window_words`` consecutive words: ``(item, phrase, words)``.

    An item with fewer words, but not none, is one window.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.size("all_words") - (window_words - 1), F.lit(1)))
    return (items.select(F.col(id_col).alias("item"), words_of(F.col(text_col)).alias("all_words")).where("size(all_words) > 0")
            .select("item", "all_words", F.explode(starts).alias("start"))
            .select("item", F.slice("all_words", F.col("start"), F.lit(window_words)).alias("words")).distinct()
            .select("item", F.monotonically_increasing_id().alias("phrase"), "words"))


def build_index(docs: DataFrame, words: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The positions, from 0, of numbered ``words`` (word, term) in all documents: ``(term, doc, position)``.

    It is stored sorted by term in every file, so that a search reads the parts
    that hold its terms.
    """
    # The key is computed before the words are dealt out, once for a text and not for each of its words.
    tokens = (docs.select(_row_key(id_col, text_col).alias("doc"), words_of(F.col(text_col)).alias("words"))
              .select("doc", F.posexplode("words").alias("position", "word")))
    return written(tokens.join(words, "word").select("term", "doc", "position").sortWithinPartitions("term"), "posting-index")


def rarest_words(index: DataFrame, phrases: DataFrame, words: DataFrame) -> DataFrame:
    """The PROBES rarest words of each phrase: ``(phrase, term, offset, turn)``, the rarest with turn 0.

    Phrases with a word that no document has are left out.
    """
    counts = index.groupBy("term").agg(F.count("*").alias("n")).join(words, "term")
    rarity = F.row_number().over(Window.partitionBy("phrase").orderBy("n", "offset")) - 1
    return (phrases.select("phrase", F.size("words").alias("length"), F.posexplode("words").alias("offset", "word")).join(counts, "word")
            .withColumn("known", F.count("*").over(Window.partitionBy("phrase"))).where("known = length")
            .select("phrase", "term", "offset", rarity.alias("turn")).where(F.col("turn") < PROBES))


def likely_places(index: DataFrame, phrases: DataFrame, words: DataFrame, slack: int = 0) -> DataFrame:
    """Where the rarest words of a phrase stand as they do in it: ``(doc, phrase, starts)``.

    With ``slack`` a word may stand that many places off.
    """
    turns = range(PROBES)
    probes = written(rarest_words(index, phrases, words), "phrase-probes")
    begins = [F.collect_set(F.when(F.col("turn") == turn, F.col("position") - F.col("offset"))).alias(f"starts{turn}") for turn in turns]
    found = (index.join(probes, "term").groupBy("doc", "phrase").agg(*begins)
             .join(probes.groupBy("phrase").agg(F.max("turn").alias("last_turn")), "phrase"))
    starts = F.col("starts0")
    for turn in turns[1:]:
        near = F.flatten(F.transform(f"starts{turn}", lambda start: F.sequence(start - slack, start + slack)))
        starts = F.when(F.col("last_turn") >= turn, F.array_intersect(starts, near)).otherwise(starts)
    return found.select("doc", "phrase", starts.alias("starts")).where("size(starts) > 0")


def find_phrases(docs: DataFrame, items: DataFrame, window_words: int = 10, slack: int = 0, id_col: str = "doc_id",
                 text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n_words`` and its ``matches`` with phrases of ``items``.

    The phrases of an item are its windows of ``window_words`` words, or all its
    words if they are fewer.  A match has the ``item``, the places of the
    ``first`` and ``last`` word, from 0, and ``exact``.  With ``slack`` there are
    matches in proximity as well: around an occurrence of the phrase's rarest
    word, every other word stands at most ``slack`` places from its own place.

    Texts are compared word by word, A to Z without regard to case.  Null and
    empty texts have no words.  Every row is judged by itself, also if it
    repeats an id or has none.  Other columns are not read.
    """
    phrases = written(phrases_of(items, window_words, item_col, item_text_col), "phrases")
    words = written(phrases.select(F.explode("words").alias("word")).distinct()
                    .select("word", F.monotonically_increasing_id().alias("term")), "phrase-words")
    index = build_index(docs, words, id_col, text_col)
    places = (likely_places(index, phrases, words, slack).join(phrases, "phrase")
              .groupBy("doc").agg(F.collect_list(F.struct("item", "words", "starts")).alias("likely")))
    rows = docs.select(_row_key(id_col, text_col).alias("doc"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def around(start: Column, length: Column, before: int, after: int) -> Column:
        """The document's words from ``before`` places before ``start`` to ``after`` places behind the last of ``length`` words."""
        first = F.greatest(start - before, F.lit(0))
        return F.slice("text_words", first + 1, F.greatest(start + length + after - first, F.lit(0)))

    def matches(phrase: Column) -> Column:
        words, length = phrase["words"], F.size(phrase["words"])
        compared = F.transform(phrase["starts"], lambda start: F.struct(
            phrase["item"].alias("item"), start.alias("first"), (start + length - 1).alias("last"),
            ((start >= 0) & (around(start, length, 0, 0) == words)).alias("exact")))
        if not slack:
            return F.filter(compared, lambda match: match["exact"])
        in_place = lambda start: F.forall(F.transform(words, lambda word, offset: F.array_contains(
            around(start + offset, F.lit(1), slack, slack), word)), lambda found: found)
        return F.filter(compared, lambda match: match["exact"] | in_place(match["first"]))

    return (rows.join(written(places, "phrase-places"), "doc", "left")
            .select(F.col("id").alias(id_col), words_of(F.col("text")).alias("text_words"), "likely")
            .select(id_col, F.size("text_words").cast("long").alias("n_words"),
                    F.coalesce(F.flatten(F.transform("likely", matches)), F.array()).alias("matches")))
