"""Paths and types of the values in a document."""

from __future__ import annotations

import pytest

from adtrail.functions.document_paths import value_paths


@pytest.mark.parametrize("text, expected", [
    ('{"a": 1, "b": {"c": null, "d": [true, "x", {"e": 1.5}]}}',
     {("", "object"), ("a", "number"), ("b", "object"), ("b.c", "null"), ("b.d", "list"), ("b.d[]", "boolean"), ("b.d[]", "text"),
      ("b.d[]", "object"), ("b.d[].e", "number")}),
    ('{"k": 1, "k": "last"}', {("", "object"), ("k", "text")}),
    ('[[1], {"a": []}]', {("", "list"), ("[]", "list"), ("[][]", "number"), ("[]", "object"), ("[].a", "list")}),
    ('{"": {"x": 0}}', {("", "object"), (".x", "number")}),
    ("null", {("", "null")}),
    ("9" * 6000, {("", "number")}),
])
def test_paths_and_types(text, expected):
    assert value_paths(text) == expected
