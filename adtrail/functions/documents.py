"""Payload documents: validation, normalisation to JSON text and field access.

Landing payloads arrive either as JSON or as Python-literal text (single
quotes, ``None``, ``True``, ``False``).  Strict JSON is recognised on the JVM
with ``try_parse_json`` and kept verbatim; only the remaining documents are
shipped, Arrow-batched, to a pandas UDF that reads them with ``json.loads`` or
``ast.literal_eval`` and writes them back as JSON.  Rows whose document is
already JSON send a NULL to Python, so the Python side only does the work the
JVM cannot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.functions.pyliteral import literal_documents_to_json


# Changes when the same text may get another verdict, so that stored verdicts are made anew.
READER_VERSION = 2
END_MARK = "~end~"


def is_json(col: Column) -> Column:
    """True when the whole text is one strict JSON document (checked on the JVM).

    The JSON reader stops at the end of the first document, so the text is read
    as the first of two array elements and the second must still be there.
    """
    framed = F.try_parse_json(F.concat(F.lit("["), col, F.lit(f',"{END_MARK}"]')))
    return F.coalesce(F.try_variant_get(framed, "$[1]", "string") == END_MARK, F.lit(False))


def normalize_documents(df: DataFrame, columns: dict[str, str],
                        parsed_col: str = "parsed") -> DataFrame:
    """Add a JSON-text column for each document column, plus a parse flag.

    ``columns`` maps input column -> output column.  A NULL document stays NULL
    and is no error; ``parsed_col`` is false when any non-null document is
    neither JSON nor a Python literal, and that output is then NULL.
    """
    flags = {src: f"__{src}_is_json" for src in columns}
    staged = df.select("*", *[
        (F.col(src).isNull() | is_json(F.col(src))).alias(flag) for src, flag in flags.items()])
    converted = staged.select("*", *[
        literal_documents_to_json(F.when(~F.col(flag), F.col(src))).alias(f"__{src}_converted")
        for src, flag in flags.items()])
    outputs = [
        F.when(F.col(flags[src]), F.col(src)).otherwise(F.col(f"__{src}_converted")).alias(dst)
        for src, dst in columns.items()]
    ok = F.lit(True)
    for src in columns:
        ok = ok & (F.col(src).isNull() | F.col(flags[src]) | F.col(f"__{src}_converted").isNotNull())
    dropped = set(flags.values()) | {f"__{src}_converted" for src in columns} | set(columns.values())
    return converted.select(*[c for c in converted.columns if c not in dropped],
                            *outputs, ok.alias(parsed_col))


def json_fields(col: Column, schema: str) -> Column:
    """Parse a JSON document once into a struct; absent or null members are NULL."""
    return F.from_json(col, schema)
