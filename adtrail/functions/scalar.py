"""Scalar column expressions shared by the models.  All are JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text a NULL part is written as inside a surrogate key: a widely used
# convention, kept so keys match those already stored in existing warehouses.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def clean_text(col: Column, default: str | None = None) -> Column:
    """Trim spaces (only the space character) at both ends, with an optional
    default for NULL."""
    if default is not None:
        col = F.coalesce(col, F.lit(default))
    return F.trim(col)


def surrogate_key(*cols: Column) -> Column:
    """Lower-case hex MD5 of the parts joined by '-', NULL parts written as
    the sentinel text."""
    parts = [F.coalesce(c.cast("string"), F.lit(SURROGATE_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def to_double(col: Column) -> Column:
    """A number or numeric text as a double; non-numeric text fails the job
    (ANSI cast)."""
    return F.trim(col).cast("double")


def to_int_strict(col: Column, what: str = "value") -> Column:
    """A number or numeric text as int.  Integral decimals such as '2.0' are
    accepted; a fractional value fails the job."""
    text = F.trim(col)
    exact = text.try_cast("int")
    dec = text.cast("decimal(38,10)")
    return (F.when(col.isNull(), F.lit(None).cast("int"))
            .when(exact.isNotNull(), exact)
            .when(dec == F.floor(dec), dec.cast("int"))
            .otherwise(F.raise_error(F.concat(F.lit(f"non-integral {what}: "), col)).cast("int")))


def to_decimal(col: Column, precision: int, scale: int) -> Column:
    """Decimal text rounded half up to the scale; overflow or bad text fails."""
    return F.trim(col).cast(f"decimal({precision},{scale})")


def minus_hours(ts: Column, hours: int) -> Column:
    """Timestamp minus an exact number of hours, time of day kept."""
    return ts - F.make_dt_interval(F.lit(0), F.lit(hours))


def hour_start(ts: Column) -> Column:
    """Start of the hour of a timestamp_ntz, computed from its fields so no
    time zone (and no daylight-saving gap) is involved."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def percent(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """100 * numerator / denominator as an exact decimal rounded half up;
    NULL when the denominator is 0 or NULL."""
    num = numerator.cast("decimal(20,0)") * F.lit(100)
    den = F.nullif(denominator.cast("decimal(20,0)"), F.lit(0).cast("decimal(20,0)"))
    return F.round(num / den, scale).cast(f"decimal(38,{scale})")


def flag(condition: Column, yes=1, no=0) -> Column:
    """Searched CASE: a NULL condition falls to the ELSE branch."""
    return F.when(condition, F.lit(yes)).otherwise(F.lit(no))


def parse_event_time(col: Column, numeric: bool = False) -> Column:
    """Event time as timestamp_ntz from a timestamp, text or (``numeric``) nanoseconds since 1970 in UTC.

    What cannot be read becomes NULL; the caller tells that apart from a NULL input.
    """
    if numeric:
        micros = F.floor(col.cast("decimal(28,0)") / 1000).cast("bigint")  # doubles would round
        days = F.floor(micros / 86_400_000_000)
        seconds = (micros - days * 86_400_000_000) / 1_000_000
        return (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
                + F.make_dt_interval(days.cast("int"), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)")))
    return col.try_cast("timestamp_ntz")
