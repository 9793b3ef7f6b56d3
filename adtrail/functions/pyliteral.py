"""Reading documents written as JSON or as Python literals, in Python workers.

This module is shipped to executors by value (it only needs the standard
library and pandas), so the UDF runs wherever a Python worker does, whether
or not the package is installed there.
"""

from __future__ import annotations

import ast
import json
import math
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _clean(value):
    """Make a parsed document JSON-serialisable: NaN becomes null, tuples and
    sets become lists, bytes become text."""
    if isinstance(value, float):
        return None if (math.isnan(value) or math.isinf(value)) else value
    if isinstance(value, dict):
        return {(k if isinstance(k, str) else json.dumps(_clean(k))): _clean(v)
                for k, v in value.items()}
    if isinstance(value, (list, tuple, set, frozenset)):
        return [_clean(v) for v in value]
    if isinstance(value, bytes):
        return value.decode("utf-8", errors="replace")
    return value


def _reject_constant(name: str):
    raise ValueError(f"not a literal: {name}")


# Python keywords of a literal and their JSON spelling.
LITERAL_WORDS = (("None", "null"), ("True", "true"), ("False", "false"))


# A quoted string of a literal without backslashes: no escapes are possible,
# so a string ends at the next quote of the kind that opened it.
QUOTED = re.compile(r"""('[^']*'|"[^"]*")""")


# JSON's own spellings, which are no Python literals.
JSON_WORDS = re.compile(r"\b(?:null|true|false)\b")


def _json_words(structure: str) -> str:
    if JSON_WORDS.search(structure):
        raise ValueError("not a literal")
    for word, json_word in LITERAL_WORDS:
        structure = structure.replace(word, json_word)
    return structure


def _quick_literal(text: str) -> str | None:
    """JSON text of a literal holding no backslash (the common shape).

    Splitting on the quoted strings separates them (odd parts) from the
    structure between them (even parts), so keywords are rewritten only
    outside strings and single-quoted strings are re-quoted.  Returns None
    when the text needs the general reader."""
    if "\\" in text:
        return None
    try:
        return _requoted_literal(text)
    except ValueError:
        return None


def _requoted_literal(text: str) -> str | None:
    """The rewriting itself; raises ValueError if the result is no JSON."""
    if '"' not in text:
        # Every quote delimits a string: strings are the odd parts of a split.
        parts = text.split("'")
        if len(parts) % 2 == 0:
            return None
        for i in range(0, len(parts), 2):
            parts[i] = _json_words(parts[i])
        candidate = '"'.join(parts)
    else:
        parts = QUOTED.split(text)
        for i, part in enumerate(parts):
            if i % 2:
                if part[0] == "'":
                    parts[i] = '"' + part[1:-1].replace('"', '\\"') + '"'
            else:
                parts[i] = _json_words(part)
        candidate = "".join(parts)
    json.loads(candidate, parse_constant=_reject_constant)
    return candidate


def document_to_json(text: str | None) -> str | None:
    """JSON text of a document written as JSON or as a Python literal.

    Returns None when the text is neither; the caller tells that apart from a
    NULL input.
    """
    if text is None:
        return None
    quick = _quick_literal(text)
    if quick is not None:
        return quick
    try:
        parsed = ast.literal_eval(text)
    except Exception:  # any failure means the text is not a literal
        try:
            parsed = json.loads(text)
        except (ValueError, RecursionError):
            return None
    try:
        return json.dumps(_clean(parsed), ensure_ascii=False, allow_nan=False)
    except (TypeError, ValueError, OverflowError, RecursionError):
        return None


@F.pandas_udf(StringType())
def literal_documents_to_json(texts: pd.Series) -> pd.Series:
    """Vectorised :func:`document_to_json`; NULL entries pass through untouched."""
    out = texts.astype(object)
    mask = texts.notna()
    if mask.any():
        out = out.where(~mask, texts[mask].map(document_to_json))
    return out


cloudpickle.register_pickle_by_value(sys.modules[__name__])
