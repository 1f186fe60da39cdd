"""Scalar column functions.

Everything here returns a ``Column`` made of built-in expressions, so it stays
inside whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "col_of", "as_text", "timestamp_text", "key_columns", "TIMESTAMP_TEXT", "row_fingerprint", "surrogate_key", "payment_description",
    "PAYMENT_DESCRIPTIONS", "bucketize", "DISTANCE_EDGES", "DISTANCE_LABELS", "base_id",
    "safe_growth", "quarter_label", "truncate_month", "truncate_hour", "trip_seconds",
    "trip_hours", "coerce_long", "round_money", "money", "MONEY", "format_month", "in_months",
    "parse_timestamp", "first_digits", "cast_strict", "safe_cast",
]

MONEY = "decimal(18,2)"

# Payment type codes and their descriptions; any other code (0 and NULL included) is EMPTY.
PAYMENT_DESCRIPTIONS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# Right-closed distance segments (miles) and their labels; NULL distance is "error".
DISTANCE_EDGES = [1.0, 3.0, 7.0, 10.0]
DISTANCE_LABELS = ["1_mile", "1_to_3_miles", "3_to_7_miles", "7_to_10_miles", "more_than_10_miles"]

_SEPARATOR = "\u001f"  # unit separator: cannot appear in ids, times or amounts
_NULL_MARK = "\u0001"  # start-of-heading: marks NULL in surrogate keys


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def as_text(c: str | Column) -> Column:
    """Value as text.  Pass timestamps through ``timestamp_text`` for one fixed format."""
    return col_of(c).cast("string")


def timestamp_text(c: str | Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` text, the same for every value."""
    return F.date_format(col_of(c), TIMESTAMP_TEXT)


def key_columns(df, cols: Sequence[str]) -> list[Column]:
    """Key columns of ``df`` as text-ready columns: timestamps in one fixed format, others as they are."""
    types = dict(df.dtypes)
    return [timestamp_text(c) if types.get(c, "").startswith("timestamp") else F.col(c) for c in cols]


def row_fingerprint(cols: Sequence[str | Column], separator: str = _SEPARATOR) -> Column:
    """MD5 of the values as text with NULL read as empty text.

    Values are joined with a separator that cannot occur in them, so rows that
    differ in any column get different fingerprints (joining without one would
    let routes 1->23 and 12->3 collide).
    """
    parts = [F.coalesce(as_text(c), F.lit("")) for c in cols]
    return F.md5(F.concat_ws(separator, *parts))


def surrogate_key(cols: Sequence[str | Column]) -> Column:
    """Hash of key columns that keeps NULL apart from every real value."""
    parts = [F.coalesce(as_text(c), F.lit(_NULL_MARK)) for c in cols]
    return F.md5(F.concat_ws(_SEPARATOR, *parts))


def payment_description(code: str | Column) -> Column:
    c = col_of(code)
    expr = None
    for k, label in PAYMENT_DESCRIPTIONS.items():
        expr = F.when(c == k, label) if expr is None else expr.when(c == k, label)
    return expr.otherwise("EMPTY")


def bucketize(value: str | Column, edges: Sequence[float] = DISTANCE_EDGES,
              labels: Sequence[str] = DISTANCE_LABELS, null_label: str = "error") -> tuple[Column, Column]:
    """Right-closed buckets: (label, sort rank). Rank is 1-based; NULL gets the last rank."""
    v = col_of(value)
    label = F.when(v.isNull(), null_label)
    rank = F.when(v.isNull(), len(labels) + 1)
    for i, edge in enumerate(edges):
        label = label.when(v <= edge, labels[i])
        rank = rank.when(v <= edge, i + 1)
    return label.otherwise(labels[len(edges)]), rank.otherwise(len(edges) + 1).cast("int")


def base_id(base_num: str | Column) -> Column:
    """Short base id: ``s/`` if 7 divides n, ``a/`` if 3 does, else ``e/``; then n as hex, >= 3 digits.

    n is the integer after the first character (``B02884`` -> ``s/b44``).  Hex is
    padded, never truncated, and NULL stays NULL.
    """
    b = col_of(base_num)
    n = F.substr(b, F.lit(2)).cast("long")
    prefix = F.when(n % 7 == 0, "s/").when(n % 3 == 0, "a/").otherwise("e/")
    return F.when(n.isNotNull(), F.concat(prefix, F.format_string("%03x", n)))


def safe_growth(now: str | Column, before: str | Column) -> Column:
    """(now - before) / before as a fraction; NULL on a NULL or zero base."""
    n, b = col_of(now).cast("double"), col_of(before).cast("double")
    return F.when(b.isNull() | (b == 0), F.lit(None).cast("double")).otherwise((n - b) / b)


def quarter_label(ts: str | Column) -> Column:
    return F.concat(F.lit("Q"), F.quarter(col_of(ts)).cast("string"))


def truncate_month(ts: str | Column) -> Column:
    """First instant of the month as ``timestamp_ntz``, independent of the session zone."""
    return F.trunc(F.to_date(col_of(ts)), "month").cast("timestamp_ntz")


def truncate_hour(ts: str | Column) -> Column:
    """Start of the hour as ``timestamp_ntz``, independent of the session zone."""
    t = col_of(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def trip_seconds(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from start to end; negative when end comes first."""
    return F.timestamp_diff("SECOND", col_of(start), col_of(end))


def trip_hours(start: str | Column, end: str | Column) -> Column:
    """Fractional hours from start to end, microseconds kept."""
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end)).cast("double") / 3.6e9


def coerce_long(c: str | Column) -> Column:
    """64-bit integer, truncated toward zero; NULL, NaN and unparseable text give 0."""
    d = col_of(c).try_cast("double")
    # Whole numbers are read as such first: a double holds only 53 bits of them.
    return F.coalesce(col_of(c).try_cast("long"), F.when(~F.isnan(d), d).try_cast("long"), F.lit(0).cast("long"))


def cast_strict(c: str | Column, dtype: str) -> Column:
    """Cast that fails the query on bad input (ANSI semantics)."""
    return col_of(c).cast(dtype)


def safe_cast(c: str | Column, dtype: str) -> Column:
    """Cast that gives NULL on bad input."""
    return col_of(c).try_cast(dtype)


def money(c: str | Column) -> Column:
    """Amount as ``decimal(18,2)``."""
    return col_of(c).cast(MONEY)


def round_money(c: str | Column, scale: int = 2) -> Column:
    """Round half-up on an exact decimal (doubles would round 1.005 the binary way)."""
    v = col_of(c)
    return F.round(v.cast("decimal(38,10)"), scale)


def format_month(ts: str | Column) -> Column:
    return F.date_format(col_of(ts), "yyyy-MM")


def in_months(ts: str | Column, months: Iterable[str | None]) -> Column:
    """Whether a time lies in one of the ``yyyy-MM`` months; None stands for a missing time.

    Neighbouring months become one range of times, which file scans can skip by.
    """
    months, time = list(months), col_of(ts)
    found = time.isNull() if None in months else F.lit(False)
    numbers = sorted({int(m[:-3]) * 12 + int(m[-2:]) - 1 for m in months if m is not None})
    first_day = lambda number: F.lit(f"{number // 12:04d}-{number % 12 + 1:02d}-01").cast("timestamp_ntz")
    for i, number in enumerate(numbers):
        if i == 0 or numbers[i - 1] < number - 1:
            start = number
        if i + 1 == len(numbers) or numbers[i + 1] > number + 1:
            found = found | ((time >= first_day(start)) & (time < first_day(number + 1)))
    return found


def parse_timestamp(c: str | Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse text to ``timestamp_ntz``; unparseable text gives NULL.

    The standard format is read without a time zone, so no hour is lost where
    the session's zone changes to summer time.
    """
    if fmt == "yyyy-MM-dd HH:mm:ss":
        whole = col_of(c).rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
        return F.when(whole, col_of(c).try_cast("timestamp_ntz"))
    return F.try_to_timestamp(col_of(c), F.lit(fmt)).cast("timestamp_ntz")


def as_instant(wall_clock: str | Column) -> Column:
    """A wall-clock time, to the second, as the instant at which UTC clocks show it, whatever the session's zone."""
    t = col_of(wall_clock)
    return F.timestamp_seconds(F.unix_date(F.to_date(t)).cast("long") * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t))


def hour_of_instant(instant: str | Column) -> Column:
    """The wall-clock hour that UTC clocks show at an instant, whatever the session's zone."""
    hours = F.floor(F.unix_seconds(col_of(instant)) / 3600)
    day = F.date_from_unix_date(F.floor(hours / 24).cast("int"))
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.pmod(hours, F.lit(24)).cast("int"), F.lit(0), F.lit(0))


def first_digits(c: str | Column) -> Column:
    """The first run of digits in a text, NULL when there is none."""
    return F.regexp_substr(col_of(c), F.lit(r"[0-9]+"))
