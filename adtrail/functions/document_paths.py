"""What documents hold: the path and type of every value, counted in Python workers.

Shipped to executors by value, so that it runs wherever a Python worker does.
"""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle

PATH_COUNTS = "document string, event_name string, source_file_name string, path string, value_type string, event_rows bigint"


def value_paths(text: str) -> set[tuple[str, str]]:
    """The different (path, type) pairs of a JSON document, the document itself under the empty path.

    A member's path is that of its object, a dot and its key, without the dot
    for members of the document itself; ``[]`` stands for every element of a list.
    """
    found = set()
    # Numbers of any length are read as floats, as only their type matters.
    waiting = [("", "", json.loads(text, parse_int=float))]
    while waiting:
        path, before_key, value = waiting.pop()
        if isinstance(value, dict):
            kind = "object"
            waiting += [(before_key + key, f"{before_key}{key}.", member) for key, member in value.items()]
        elif isinstance(value, list):
            kind = "list"
            waiting += [(f"{path}[]", f"{path}[].", element) for element in value]
        elif isinstance(value, bool):
            kind = "boolean"
        else:
            kind = "null" if value is None else "text" if isinstance(value, str) else "number"
        found.add((path, kind))
    return found


def count_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of PATH_COUNTS for event rows ``(event_name, source_file_name, context, payload)``, added up for each batch."""
    for batch in batches:
        counts = Counter()
        for name, file, *documents in batch.itertuples(index=False, name=None):
            for document, text in zip(("context", "payload"), documents):
                if text is not None:
                    counts.update((document, name, file, *found) for found in value_paths(text))
        yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=[c.split()[0] for c in PATH_COUNTS.split(", ")])


cloudpickle.register_pickle_by_value(sys.modules[__name__])
