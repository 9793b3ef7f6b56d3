"""Classifiers, url and quality rules, and surrogates on small rows made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from adtrail.llm.quality_classifier import dual_coordinate_descent, fit_quality_model
from adtrail.llm.quality_rules import judge_quality
from adtrail.llm.queries import filter_urls
from adtrail.llm.samples import labelled_sample
from adtrail.llm.surrogates import assign_surrogates, replace_private_data
from adtrail.llm.toxicity import fit_cumulative_link, fit_severity_model
from adtrail.llm.url_filter import Rule, fit_url_model, judge_urls

WORDS = "the quick brown fox jumps over a lazy dog while seven small birds sing in green old trees near our house".split()


def sentences(seed: int, count: int) -> list[str]:
    random_ = random.Random(seed)
    return [" ".join(random_.choice(WORDS) for _ in range(random_.randint(25, 80))) for _ in range(count)]


def table(spark, texts: list[str], labels: list[int], label: str):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, label string")
    return docs, spark.createDataFrame(list(enumerate(labels)), f"doc_id long, {label} int")


def test_quality_scores_of_unseen_texts(spark):
    good, bad = sentences(1, 200), [t.replace(" ", " *** ") for t in sentences(2, 100)]
    docs, labels = table(spark, good[:150] + bad[:70], [1] * 150 + [0] * 70, "quality")
    model = fit_quality_model(labelled_sample(docs, labels, "quality", 500))
    unseen = spark.createDataFrame([(t, 1) for t in good[150:]] + [(t, 0) for t in bad[70:]] + [("", -1), (None, -1)], "text string, truth int")
    scored = unseen.withColumn("score", model.score(F.col("text"))).collect()
    assert all((r["score"] >= 0.7) == r["truth"] for r in scored if r["truth"] >= 0)
    assert all(0 <= r["score"] <= 1 for r in scored)


@pytest.mark.parametrize("labels", [[], [1, 1, 1]])
def test_quality_model_without_both_classes(spark, labels):
    docs, marks = table(spark, ["a b"] * 3, labels, "quality")
    score = docs.select(fit_quality_model(labelled_sample(docs, marks, "quality", 10)).score(F.col("text"))).first()[0]
    assert score == pytest.approx((len(labels) + 1) / (len(labels) + 2))


def test_dual_coordinate_descent_reaches_the_hinge_loss_minimum():
    """Compared with subgradient descent on the same loss."""
    random_ = np.random.default_rng(0)
    rows = [np.flatnonzero(random_.random(6) < 0.5) for _ in range(80)]
    dense = np.array([[float(j in r) for j in range(6)] for r in rows])
    signs = np.where(dense[:, 0] + dense[:, 1] > random_.random(80), 1.0, -1.0)
    loss = lambda w: 0.5 * w @ w + np.maximum(0, 1 - signs * (dense @ w)).sum()
    found = dual_coordinate_descent(rows, np.ones(6), signs, np.ones(80), passes=500)
    other = np.zeros(6)
    for step in range(1, 20000):
        hit = signs * (dense @ other) < 1
        other -= (other - (signs[hit, None] * dense[hit]).sum(axis=0)) / (step + 50)
    assert loss(found) <= loss(other) + 1e-2


def test_toxic_texts_of_unseen_forms(spark):
    random_ = random.Random(3)
    harmless, endings = sentences(4, 300), ["", "s", "ish", "hood", "ly"]
    abusive = []
    for text in sentences(5, 120):
        words = text.split()
        for _ in range(random_.randint(2, 6)):
            words.insert(random_.randrange(len(words)), random_.choice(["grumblewort", "snollygast"]) + random_.choice(endings))
        abusive.append(" ".join(words))
    docs, labels = table(spark, harmless[:200] + abusive[:80], [0] * 200 + [1] * 80, "toxic")
    model = fit_severity_model(labelled_sample(docs, labels, "toxic", 500))
    rows = [(t, 0) for t in [*harmless[200:], "", None]] + [(t, 1) for t in abusive[80:]]
    scored = spark.createDataFrame(rows, "text string, truth int").withColumn("s", model.severity(F.col("text"))).collect()
    assert all((r["s"]["toxic_probability"] >= 0.5) == r["truth"] for r in scored)
    assert all(0 <= r["s"]["expected_severity"] <= 2 for r in scored)


def test_severity_model_without_labels(spark):
    docs, labels = table(spark, ["a b"], [], "toxic")
    model = fit_severity_model(labelled_sample(docs, labels, "toxic", 10))
    assert docs.select(model.severity(F.col("text")).alias("s")).first()["s"]["toxic_probability"] < 0.01


def test_cumulative_link_thresholds_rise_with_the_grades():
    grades = np.repeat([0, 1, 2], 60)
    rows = np.arange(180)
    weights, thresholds = fit_cumulative_link(rows, np.zeros(180, int), grades.astype(float), grades, 1, steps=2000)
    assert weights[0] > 0 and thresholds[0] < thresholds[1]
    assert thresholds[0] < weights[0] * 1 < thresholds[1] < weights[0] * 2


RULES = [Rule("net/", "block"), Rule("example.net/en/", "allow"), Rule("example.com/de/", "block")]


def test_url_rules_and_trees(spark):
    plain = [f"http://site{chr(97 + i % 26)}.example.org/en/{i}" for i in range(150)]
    unwanted = [f"http://buy-now-{i}-cheap.example.org/en/{i}?a=1&b=2&c={i}" for i in range(80)]
    labelled = spark.createDataFrame([(u, 0) for u in plain[:100]] + [(u, 1) for u in unwanted[:50]] + [(None, 1)], "url string, label int")
    model = fit_url_model(labelled)
    urls = {
        "http://A.Example.NET/en/x?q": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "https://example.net/fr/#/en/": ("example.net", "/fr/", "net/", "block"),
        "ftp://notexample.com/de/": ("notexample.com", "/de/", None, None),
        "x://example.com/de/a://b": ("example.com", "/de/a://b", "example.com/de/", "block"),
        "no scheme": ("", "", None, None), None: ("", "", None, None),
        "http://net?x": ("net", "", None, None),
    }
    frame = spark.createDataFrame([(u, "clash", 1) for u in [*urls, *plain[100:], *unwanted[50:]]], "url string, suffix string, features int")
    found = {r["url"]: r for r in judge_urls(frame, RULES, model).collect()}
    for url, (host, path, rule, verdict) in urls.items():
        assert (found[url]["host"], found[url]["path"], found[url]["rule"]) == (host, path, rule)
        assert found[url]["verdict"] == verdict or verdict is None and found[url]["verdict"] in ("allow", "block")
    assert {found[u]["verdict"] for u in plain[100:]} == {"allow"} and {found[u]["verdict"] for u in unwanted[50:]} == {"block"}


def plain_statistics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_rules(spark):
    texts = sentences(6, 150)
    junk = [t.replace(" ", "###$$$ ") for t in sentences(7, 5)]
    odd = [None, "", "\u00a0 one\u2003two \x0b three", "a b\na b\n\na b", "one two three four five six seven eight " * 5,
           "w " * 50, texts[0] + "\n" + texts[0][:60] + "\n" + texts[1], "x" * 100_000, " ".join(map(str, range(20_000)))]
    rows = [(i, t, "en" if i % 2 else None, "a", 1, 2) for i, t in enumerate([*texts, *junk, *odd])] + [(None, texts[2], None, None, 1, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, distance int, `group` int")
    found = judge_quality(docs).collect()
    assert len(found) == len(rows)
    text_of = {r[0]: r[1] for r in rows}
    for r in found:
        counts = plain_statistics(text_of[r["doc_id"]])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == counts
        assert r["base_failed"] == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not (r["kept"] and r["base_failed"])
    kept = {r["doc_id"] for r in found if r["kept"]}
    assert set(range(150)) | {None} <= kept and not kept & set(range(150, 155))


def test_small_groups_are_judged_by_their_own_language(spark):
    """Long words are usual in one language and odd in the other, in sources of two documents each."""
    short, long = sentences(8, 61), [re.sub(r"(\w+)", r"\1\1\1\1\1", t) for t in sentences(9, 21)]
    rows = [(i, t, "en", f"s{i // 2}") for i, t in enumerate([*short[:60], long[20]])]
    rows += [(100 + i, t, "de", f"s{i // 2}") for i, t in enumerate([*long[:20], short[60]])]
    found = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).where("not kept")
    assert {r["doc_id"] for r in found.collect()} == {60, 120}


def test_quality_rules_of_nothing(spark):
    assert judge_quality(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0


# Invented people, addresses and numbers.
PRIVATE = [
    (1, "Write to anna.k@mail.example.com or call +1 (564) 555-4526 today."),
    (2, "Mr. John Smith and Mrs. Smith met Frau Anna Berg; anna.k@mail.example.com again, from 10.20.30.40."),
    (3, "Господин Иван Петров paid with 4111111111111111."),
    (3, "Господин Иван Петров paid with 4111111111111111."),
    (4, "Nothing here: 12.5 of 300 in 2024-03-01, @home."), (5, ""), (6, None),
    (None, "Call +1 (564) 555-4526"),
]


def test_surrogates_keep_form_and_reference(spark):
    docs = spark.createDataFrame([(*r, 9) for r in PRIVATE], "doc_id long, text string, surrogates int")
    found = [tuple(r) for r in replace_private_data(docs, "key").select("doc_id", "text", "n_replaced").collect()]
    by_id = {i: t for i, t, _ in found}
    assert len(found) == len(PRIVATE) and found.count((3, by_id[3], 2)) == 2
    assert by_id[4] == PRIVATE[4][1] and by_id[5] == "" and by_id[6] is None and "5" not in by_id[None]
    first = re.fullmatch(r"Write to ([a-z]+\.[a-z]@[a-z]+\.[a-z]+\.com) or call (\+1 \(\d{3}\) \d{3}-\d{4}) today\.", by_id[1])
    second = re.fullmatch(r"Mr\. ([A-Z][a-z]+n) ([A-Z][a-z]+) and Mrs\. ([A-Z][a-z]+) met Frau ([A-Z][a-z]+na) ([A-Z][a-z]+); (\S+) again, from ([\d.]+)\.", by_id[2])
    assert first[1] == second[6] != "anna.k@mail.example.com" and second[2] == second[3] not in ("Smith", second[5])
    assert re.fullmatch(r"Господин [А-Я][а-я]+ [А-Я][а-я]+ paid with \d{16}\.", by_id[3]) and "Петров" not in by_id[3]


def test_names_are_replaced_without_their_title_too(spark):
    # Invented people.
    texts = ["Smith? Mr. John Smith came. Smith's friend John said: Smithson, ask Mrs. J. R. O'Neil-Berg or O'Neil-Berg.",
             "Smith and John have no title here."]
    docs = spark.createDataFrame([(1, texts[0]), (2, texts[1]), (None, texts[0])], "doc_id long, text string")
    found = {r["doc_id"]: r for r in replace_private_data(docs, "key").collect()}
    new = re.fullmatch(r"(\w+)\? Mr\. (\w+) (\w+) came\. (\w+)'s friend (\w+) said: Smithson, ask Mrs\. [A-Z]\. [A-Z]\. (\w+) or (\w+)\.", found[1]["text"])
    assert new[1] == new[3] == new[4] != "Smith" and new[2] == new[5] != "John" and new[6] == new[7]
    assert found[1]["n_replaced"] == 6 and (found[2]["text"], found[2]["n_replaced"]) == (texts[1], 0)
    assert not re.search("Smith(?!son)|John|Neil|Berg", found[None]["text"])


def test_hex_secrets_of_either_case(spark):
    # Made-up keys.
    keys = ["9233A8EC" * 5, "9233a8ec" * 5, "9233A8ec" * 5]
    docs = spark.createDataFrame([(i, f'TOKEN = "{k}"') for i, k in enumerate(keys)], "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in replace_private_data(docs, "key").collect()}
    for i, form in enumerate(["[0-9A-F]{40}", "[0-9a-f]{40}", "(?:[0-9]{4}[A-F][0-9][a-f]{2}){5}"]):
        assert re.fullmatch(f'TOKEN = "{form}"', found[i]) and keys[i] not in found[i]


def test_surrogates_never_collide(spark):
    """Two-digit codes leave so little room that many are drawn again."""
    values = spark.createDataFrame([("card", f"{i:03}") for i in range(0, 300)], "kind string, value string")
    found = assign_surrogates(values, "key").collect()
    surrogates = {r["surrogate"] for r in found}
    assert len(surrogates) == 300 and not surrogates & {r["value"] for r in found}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, None)]])
def test_pages_without_urls(spark, tmp_path, rows):
    spark.createDataFrame(rows, "page_id int, url string").write.parquet(f"{tmp_path}/pages.parquet")
    found = filter_urls(spark, str(tmp_path)).select("page_id", "host", "path", "rule", "verdict").collect()
    assert sorted(map(tuple, found)) == [(i, "", "", None, "allow") for i, _ in rows]
