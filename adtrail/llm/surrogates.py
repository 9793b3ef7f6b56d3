"""Replacing private data by made-up data of the same kind.

Addresses, numbers, keys and names of people are found by pattern.  A person is
found behind a title, and from then on by each of their names alone, anywhere in
the same text; people who never have a title in a text are not found.  Each
different value gets one surrogate for the whole corpus, derived from a secret
key, so whoever is mentioned twice is still mentioned twice.  Surrogates keep
the form of what they replace: digits stay digits, letters keep their script
and case, first names keep their gender.  They are checked against each other
and against all real values, and drawn again until no two values share one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.llm.storage import stored

MALE = r"Mr|Herrn?|Monsieur|Señor|Sr|Signor|[Гг]осподин|г-н"
FEMALE = r"Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Signora|[Гг]оспожа|г-жа"
TITLE = rf"(?:{MALE}|{FEMALE})\.? "
INITIAL = r"\p{Lu}\."
#: A capitalised word of two letters or more, with inner hyphens and apostrophes but without a possessive 's.
NAME = r"\p{Lu}(?:\p{L}++|(?=['’-]\p{Lu}))(?:['’-](?!s(?!\p{L}))\p{L}++){0,5}"
NAMES = rf"(?:{INITIAL} ?){{0,4}}{NAME}"
#: Kinds of private data in order of preference, each with its pattern.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "secret": r"(?<![A-Za-z0-9_-])(?:[0-9A-Fa-f]{32,}|(?:AKIA|gh[pousr]_|sk[-_]|xox[abp]-)[A-Za-z0-9_-]{16,})(?![A-Za-z0-9_-])",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)",
    "iban": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "phone": r"(?<![\d+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})(?!\d)",
    "card": r"(?<![\d.,-])(?:\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{13,19}|\d{3}-\d{2}-\d{4})(?![\d-])",
    "person": rf"(?<![\p{{L}}\p{{N}}]){TITLE}{NAMES}(?: {NAMES})?",
}
ANY = "|".join(PATTERNS.values())
#: Syllables of invented names, by script.
SYLLABLES = {
    "latin": [c + v for c in "bdfgklmnprstv" for v in "aeiou"],
    "cyrillic": [c + v for c in "бвгдзклмнпрст" for v in "аеиоу"],
}
#: Kinds of names, in the order in which a name that stands alone is looked up.
NAME_KINDS = ("family", "female", "male")
#: Draws for one value before its form is taken to have no free surrogate left.
MAX_DRAWS = 60


def _parts(finding: Column) -> Column:
    """A finding as parts ``(kind, value)`` that join to the whole; a part without a kind stays as it is.

    A name that stands alone is of the kind ``name``.
    """
    kind = F.lit("name")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(finding.rlike(rf"^(?:{pattern})$"), name).otherwise(kind)
    gender = F.when(finding.rlike(rf"^(?:{FEMALE})\.? "), "female").otherwise("male")
    title = F.regexp_extract(finding, rf"^{TITLE}", 0)
    pieces = F.regexp_extract_all(finding.substr(F.length(title) + 1, F.length(finding)), F.lit(rf"{INITIAL}|{NAME}| "), F.lit(0))
    part = lambda kind, value: F.struct(kind.alias("kind"), value.alias("value"))
    nothing = F.lit(None).cast("string")
    named = F.concat(F.array(part(nothing, title)), F.transform(pieces, lambda piece, i: part(
        F.when(piece == " ", nothing).when(piece.endswith("."), "initial").when(i == F.size(pieces) - 1, "family").otherwise(gender), piece)))
    return F.when(kind == "person", named).otherwise(F.array(part(kind, finding)))


def _with_lone_names(findings: Column) -> Column:
    """The pattern of all private data in a text with these findings: people's names also count alone."""
    people = F.filter(findings, lambda f: f.rlike(rf"^{PATTERNS['person']}$"))
    names = F.flatten(F.transform(people, lambda f: F.filter(_parts(f), lambda part: part["kind"].isin(*NAME_KINDS))["value"]))
    # In falling order, so that a name comes before those it starts with.
    either = F.array_join(F.sort_array(F.array_distinct(names), asc=False), "|")
    return F.when(either != "", F.concat(F.lit(rf"{ANY}|(?<![\p{{L}}\p{{N}}])(?:"), either, F.lit(r")(?!\p{L})"))).otherwise(ANY)


def _pick(choices: str, digest: Column, place: Column) -> Column:
    return F.substring(F.lit(choices), (F.pmod(F.xxhash64(digest, place), F.lit(len(choices))) + 1).cast("int"), F.lit(1))


def surrogate(kind: Column, value: Column, draw: Column, key: str) -> Column:
    """The surrogate of a value; another one for each ``draw``.  Case does not change which letters are drawn."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, F.lower(value), draw.cast("string")), 256)
    # What stays: the country code of a phone number or account, the last label of a mail domain.
    start = F.length(F.regexp_extract(value, r"^(?:\+\d{1,3}(?=[ (.-])|[A-Z]{2}(?=\d{2}))", 0))
    end = F.length(value) - F.when(kind == "email", F.length(F.regexp_extract(value, r"\.[^.]*$", 0))).otherwise(0)
    bounds = F.struct(digest.alias("digest"), start.alias("start"), end.alias("end"), ((kind == "secret") & value.rlike("^[0-9A-Fa-f]+$")).alias("hex"))

    def written(b: Column) -> Column:
        def character(c: Column, i: Column) -> Column:
            drawn = lambda choices: _pick(choices, b["digest"], i)
            return (F.when((i < b["start"]) | (i >= b["end"]), c)
                    .when(c.rlike("[0-9]"), drawn("0123456789"))
                    .when(b["hex"], F.when(c.rlike("[A-F]"), drawn("ABCDEF")).otherwise(drawn("abcdef")))
                    .when(c.rlike(r"\p{IsCyrillic}"), F.when(c.rlike(r"\p{Lu}"), F.upper(drawn("абвгдежзиклмнопрстуфхцч")))
                          .otherwise(drawn("абвгдежзиклмнопрстуфхцч")))
                    .when(c.rlike(r"\p{Lu}"), drawn("ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
                    .when(c.rlike(r"\p{L}"), drawn("abcdefghijklmnopqrstuvwxyz"))
                    .otherwise(c))
        return F.array_join(F.transform(F.split(value, ""), character), "")

    def octets(b: Column) -> Column:
        part = lambda i: (F.pmod(F.xxhash64(b["digest"], i), F.lit(254)) + 1).cast("string")
        return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), part), ".")

    def name(b: Column, script: str, endings: tuple[str, str]) -> Column:
        syllables = F.array(*map(F.lit, SYLLABLES[script]))
        drawn = lambda i: F.get(syllables, F.pmod(F.xxhash64(b["digest"], i), F.lit(len(SYLLABLES[script]))).cast("int"))
        # Later draws are longer, so names never run out.
        word = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(3) + F.floor(draw / 4).cast("int")), drawn), "")
        return F.initcap(F.concat(word, F.when(kind == "female", endings[0]).when(kind == "male", endings[1]).otherwise("")))

    made = lambda b: (F.when(kind == "ip", octets(b))
                      .when(kind.isin("male", "female", "family"),
                            F.when(value.rlike(r"\p{IsCyrillic}"), name(b, "cyrillic", ("на", "н"))).otherwise(name(b, "latin", ("na", "n"))))
                      .otherwise(written(b)))
    return F.transform(F.array(bounds), made)[0]  # an array of one, so that the digest is made once


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """``values(kind, value)``, all different, with a ``surrogate`` that no other value has or is."""
    drawn = values.withColumn("draw", F.lit(0))
    for _ in range(MAX_DRAWS):
        drawn = stored(drawn.withColumn("surrogate", surrogate(F.col("kind"), F.col("value"), F.col("draw"), key)))
        owner = F.struct("draw", "value", "kind")
        real = drawn.select(F.col("value").alias("surrogate"), F.struct(F.lit(-1).alias("draw"), "value", "kind").alias("owner"))
        clashes = stored(drawn.select("surrogate", owner.alias("owner")).union(real)
                         .groupBy("surrogate").agg(F.min("owner").alias("keeper"), F.count("*").alias("n"))
                         .where("n > 1").select("surrogate", "keeper"))
        # A value that several kinds share is only its own clash if it is drawn for itself.
        again = stored(drawn.join(clashes, "surrogate").where(owner != F.col("keeper")).select("kind", "value", F.lit(1).alias("again")))
        if again.isEmpty():
            return drawn.select("kind", "value", "surrogate")
        drawn = (drawn.drop("surrogate").join(again, ["kind", "value"], "left")
                 .select("kind", "value", (F.col("draw") + F.coalesce("again", F.lit(0))).alias("draw")))
    raise ValueError(f"no free surrogate after {MAX_DRAWS} draws: some form of value is used up")


def replace_private_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with private data in the text replaced, and ``n_replaced``, the findings of each document.

    The same value has the same surrogate everywhere, a family name also behind
    different titles and first names, and alone in texts that name it behind a
    title.  Initials become other initials, which people may share.  The text
    around findings is unchanged.  Null texts stay null and have no findings.
    Rows that repeat an id with its text fare alike; in rows without an id,
    findings are blotted out with asterisks, as nothing ties surrogates to them.
    """
    findings = F.regexp_extract_all(F.col(text_col), F.lit(ANY), F.lit(0))
    parts = (docs.select(F.col(id_col).alias("id"), findings.alias("findings")).where("id is not null and size(findings) > 0")
             .select("id", F.explode("findings").alias("finding"))
             .select("id", F.explode(_parts(F.col("finding"))).alias("part"))
             .select("id", "part.kind", "part.value").where("kind is not null"))
    parts = stored(parts.distinct())
    values = parts.select("kind", "value").distinct()
    initials = values.where("kind = 'initial'").withColumn("surrogate", surrogate(F.col("kind"), F.col("value"), F.lit(0), key))
    surrogates = assign_surrogates(values.where("kind <> 'initial'"), key).union(initials)
    entry = lambda kind, value: F.concat(kind, F.lit(":"), value)
    by_doc = (parts.join(surrogates, ["kind", "value"]).groupBy("id")
              .agg(F.map_from_entries(F.collect_list(F.struct(entry(F.col("kind"), F.col("value")), "surrogate"))).alias("surrogates")))  # as many as the text holds

    def rewritten(finding: Column) -> Column:
        known = lambda kind, value: F.element_at(F.col("_surrogates"), entry(kind, value))
        return F.array_join(F.transform(_parts(finding), lambda part: F.when(part["kind"].isNull(), part["value"]).otherwise(F.coalesce(
            F.when(part["kind"] == "name", F.coalesce(*(known(F.lit(kind), part["value"]) for kind in NAME_KINDS)))
            .otherwise(known(part["kind"], part["value"])),
            F.regexp_replace(part["value"], ".", "*")))), "")

    joined = docs.alias("d").join(by_doc.alias("p"), F.col(f"d.{id_col}") == F.col("p.id"), "left")
    text = F.col(f"d.{text_col}")
    found = F.col("p.id").isNotNull() | F.col(f"d.{id_col}").isNull()
    kept = [c for c in docs.columns if c != "n_replaced"]
    marked = (joined.select(*(F.col(f"d.`{c}`") for c in kept), F.col("p.surrogates").alias("_surrogates"),
                            F.when(found, F.regexp_extract_all(text, F.lit(ANY), F.lit(0))).alias("_findings"))
              .withColumn("_pattern", _with_lone_names(F.col("_findings")))
              .withColumn("_findings", F.when(F.col("_pattern") == ANY, F.col("_findings"))
                          .when(F.col("_findings").isNotNull(), F.regexp_extract_all(F.col(text_col), F.col("_pattern"), F.lit(0)))))
    woven = F.zip_with(F.split(F.col(text_col), F.col("_pattern"), -1), F.transform("_findings", rewritten),
                       lambda between, new: F.concat(between, F.coalesce(new, F.lit(""))))
    added = F.when(F.col("_findings").isNotNull(), F.array_join(woven, "")).otherwise(F.col(text_col))
    return marked.select(*(added.alias(c) if c == text_col else F.col(f"`{c}`") for c in kept),
                         F.coalesce(F.size("_findings"), F.lit(0)).alias("n_replaced"))
