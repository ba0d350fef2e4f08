"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they run inside whole-stage codegen and
never leave the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DateLike = dt.date | str


def as_date(value: DateLike) -> dt.date:
    """Accept a `date`, a `datetime` or an ISO string and return a `date`."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def time_bucket(ts: Column | str, unit: str) -> Column:
    """Truncate a timestamp to the start of its minute, hour or day."""
    return F.date_trunc(unit, F.col(ts) if isinstance(ts, str) else ts)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp; the session time zone must be UTC."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def day_start(day: DateLike) -> Column:
    """Timestamp literal for midnight starting `day`, in the session time zone.

    Built by casting a date literal, so it folds to a constant that Parquet filters
    can use, unlike a filter on a derived date.
    """
    return F.lit(as_date(day)).cast("timestamp")


def relative_dates(as_of: DateLike) -> dict[str, dt.date]:
    """Today, yesterday and the day before, as the maintenance jobs use them."""
    today = as_date(as_of)
    return {
        "today": today,
        "yesterday": today - dt.timedelta(days=1),
        "history_end": today - dt.timedelta(days=2),
    }


def null_default(col: Column, default) -> Column:
    """Replace NULL with a default value."""
    return F.coalesce(col, F.lit(default))


def outcome_label(failed_components: Column, total_components: int) -> Column:
    """Classify a client: no failed component, some, or all of them."""
    return (
        F.when(failed_components == 0, F.lit("success"))
        .when(failed_components == total_components, F.lit("failure"))
        .otherwise(F.lit("partial"))
    )


def value_bucket(value: Column, width: int) -> Column:
    """Round down to a multiple of `width` in exact 64-bit integer arithmetic.

    `pmod` is never negative, so -1 falls in bucket -width, unlike integer division.
    """
    return (value - F.pmod(value, F.lit(width).cast("bigint"))).cast("bigint")


def row_sum(cols: list[Column], null_as_zero: bool = True) -> Column:
    """Add columns within a row, optionally counting NULL as 0."""
    terms = [F.coalesce(c, F.lit(0)) if null_as_zero else c for c in cols]
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total


def count_true(cols: list[Column]) -> Column:
    """Number of true values among boolean columns; NULL counts as false."""
    return row_sum([F.when(c, F.lit(1)).otherwise(F.lit(0)) for c in cols], null_as_zero=False)


_UUID = r"\A[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"
_NO_UUID = "=" * 17


def pack_id(value: Column | str) -> Column:
    """An id as bytes, for keys of large shuffles: 16 for a UUID, which has 36 characters as text.

    Different ids stay different. Any other text gets an ending that makes it longer than a packed UUID.
    """
    text = F.col(value) if isinstance(value, str) else value
    return F.when(text.rlike(_UUID), F.unhex(F.replace(text, F.lit("-"), F.lit("")))).otherwise(F.concat(text, F.lit(_NO_UUID)).cast("binary"))


def unpack_id(packed: Column | str) -> Column:
    """The id that `pack_id` made these bytes from."""
    value = F.col(packed) if isinstance(packed, str) else packed
    uuid = F.regexp_replace(F.lower(F.hex(value)), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
    text = value.cast("string")
    return F.when(F.octet_length(value) == 16, uuid).otherwise(text.substr(F.lit(1), F.length(text) - len(_NO_UUID)))


def join_texts(texts: list[Column]) -> Column:
    """Several texts, some of them NULL, as one, which shuffles in far fewer bytes than an array. Any character may occur."""
    # NUL separates the texts, so it is written in another way inside them.
    escaped = [F.replace(F.replace(t, F.lit("\1"), F.lit("\1\2")), F.lit("\0"), F.lit("\1\1")) for t in texts]
    return F.concat_ws("\0", *[F.coalesce(F.concat(F.lit("="), t), F.lit("")) for t in escaped])


def joined_text(parts: Column, i: int) -> Column:
    """The text at place `i`, from 0, of a `join_texts` value that was split at NUL."""
    text = F.get(parts, F.lit(i))
    plain = F.replace(F.replace(text, F.lit("\1\1"), F.lit("\0")), F.lit("\1\2"), F.lit("\1"))
    return F.when(text != "", plain.substr(F.lit(2), F.length(plain)))


def code_to_string(code: Column) -> Column:
    """Decimal text of an integer code."""
    return code.cast("string")


def get_key(pairs: Column, key: str) -> Column:
    """Value of the first `(key, value)` entry with the given key, else NULL.

    Works on NULL lists, NULL entries and repeated keys, and never raises: `get` returns
    NULL past the end, unlike `[0]` or `element_at` under ANSI mode. (An
    `array_position` lookup pulls the unpivot into one generated method, which measured
    1.5x slower: the method grows past what the JIT compiles.)
    """
    matches = F.filter(pairs, lambda p: p["key"] == F.lit(key))
    return F.get(matches, 0)["value"]


def reason_catalog(spark: SparkSession, labels: tuple[str, ...] | list[str], label_col: str) -> DataFrame:
    """A catalog as a DataFrame of (code, label), codes counted from 1.

    Built from an array literal with `posexplode`, so it needs no driver-side data.
    """
    return spark.range(1).select(
        F.posexplode(F.array(*[F.lit(label) for label in labels])).alias("pos", label_col)
    ).select((F.col("pos") + 1).cast("bigint").alias("code"), F.col(label_col))
