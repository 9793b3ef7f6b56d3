"""Reading payload documents written as JSON or as Python literals."""

from __future__ import annotations

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adtrail.functions.documents import normalize_documents
from adtrail.functions.pyliteral import document_to_json


@pytest.mark.parametrize("text, expected", [
    ('{"a": null, "b": [1, 2.5]}', {"a": None, "b": [1, 2.5]}),
    ("{'a': None, 'b': [1, 2.5]}", {"a": None, "b": [1, 2.5]}),
    ("{'flag': True, 'off': False}", {"flag": True, "off": False}),
    ("{'name': \"None of O'Neil's\"}", {"name": "None of O'Neil's"}),
    ("{'name': 'None Lamp', 'x': None}", {"name": "None Lamp", "x": None}),
    ("{'q': 'say \"hi\"'}", {"q": 'say "hi"'}),
    ("{'k': 'Caf\\xe9', 'n': 'Zoë'}", {"k": "Café", "n": "Zoë"}),
    ("{'t': (1, 2)}", {"t": [1, 2]}),
    ('{"a": 1, "a": 2}', {"a": 2}),
    ('{"a": NaN}', {"a": None}),
])
def test_document_reading(text, expected):
    assert json.loads(document_to_json(text)) == expected


@pytest.mark.parametrize("text", ['{"image_id": "img-1", "products": [{"pro', "{", "{'a': NaN}", "not a doc"])
def test_unreadable_documents(text):
    assert document_to_json(text) is None


def test_normalize_flags_only_the_failing_column(spark):
    # Made-up rows for the test: one per document shape, and a truncated one.
    rows = [
        ("f1", '{"eid": "e1"}', "{'mounts': []}"),
        ("f1", "{'eid': 'e2', 'x': None}", None),
        ("f2", '{"eid": "e3"}', '{"products": [{"product_id": "p'),
        ("f3", None, None),
    ]
    df = spark.createDataFrame(rows, "landing_file string, event_context string, event_data string")
    out = {r["event_context"]: r for r in normalize_documents(
        df, {"event_context": "context_json", "event_data": "data_json"}).collect()}
    assert out['{"eid": "e1"}']["parsed"] and json.loads(out['{"eid": "e1"}']["data_json"]) == {"mounts": []}
    second = out["{'eid': 'e2', 'x': None}"]
    assert second["parsed"] and json.loads(second["context_json"]) == {"eid": "e2", "x": None}
    third = out['{"eid": "e3"}']
    assert third["parsed"] is False and third["data_json"] is None and third["context_json"] == '{"eid": "e3"}'
    assert out[None]["parsed"] and out[None]["context_json"] is None


def test_json_documents_stay_on_the_jvm(spark, capsys):
    df = spark.createDataFrame([("f", '{"a": 1}', '{"b": 2}')],
                               "landing_file string, event_context string, event_data string")
    plan = normalize_documents(df, {"event_context": "c", "event_data": "d"})
    plan.explain(mode="formatted")
    text = capsys.readouterr().out
    # Documents are checked on the JVM; only the ones that fail the check
    # reach the Arrow-batched Python step (its input is masked by CASE WHEN).
    assert "ArrowEvalPython" in text and "CASE WHEN" in text
    assert plan.select(F.col("c"), F.col("d")).first() == ('{"a": 1}', '{"b": 2}')


# Made-up documents: nested dicts and lists of awkward strings and keywords,
# written with Python's repr (as a Python-literal producer would).
text = st.text(alphabet=st.sampled_from(list("abcNoneTruFls '\"\\é\t:{}[],0123")), max_size=12)
leaf = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6),
                 st.floats(allow_nan=False, allow_infinity=False, width=32), text)
value = st.recursive(leaf, lambda kids: st.one_of(st.lists(kids, max_size=3),
                                                  st.dictionaries(text, kids, max_size=3)), max_leaves=8)
documents = st.dictionaries(text, value, max_size=4)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(documents, min_size=60, max_size=60))
def test_literal_round_trip_through_spark(spark, docs):
    rows = [("f", repr(d), json.dumps(d)) for d in docs]
    df = spark.createDataFrame(rows, "landing_file string, event_context string, event_data string")
    out = normalize_documents(df, {"event_context": "c", "event_data": "d"}).collect()
    for row, doc in zip(sorted(out, key=lambda r: r["event_data"]), sorted(docs, key=json.dumps)):
        assert row["parsed"]
        assert json.loads(row["c"]) == doc == json.loads(row["d"])
