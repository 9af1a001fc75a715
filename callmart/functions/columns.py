"""Column expressions shared by every model and measure.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "UNKNOWN"

# ISO-8601 instants the feeds are allowed to carry: a bare date, or a date and
# time with optional fraction and a mandatory `Z` or numeric offset.
ISO_INSTANT_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}"
    r"(T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?))?\z"
)

LONG_CALL_SECONDS = 300


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_id(c: Column | str) -> Column:
    """Normalise a polymorphic identifier read as text.

    NULL stays NULL. Text that starts with `[` (a JSON array, or a string that
    holds one) loses every `[`, `]` and `"`, so `["a","b"]` becomes `a,b` and
    `[]` the empty string. Anything else, including text with a leading space,
    is returned unchanged.
    """
    s = _col(c).cast("string")
    return F.when(s.startswith("["), F.translate(s, '[]"', "")).otherwise(s)


def normalize_text(
    c: Column | str, lower: bool = False, default: str | None = UNKNOWN
) -> Column:
    """Strip leading and trailing spaces (only U+0020), optionally lowercase,
    and replace NULL with `default`. Blank text becomes the empty string."""
    s = F.btrim(_col(c).cast("string"), F.lit(" "))
    if lower:
        s = F.lower(s)
    return s if default is None else F.coalesce(s, F.lit(default))


def parse_instant(c: Column | str) -> Column:
    """Parse ISO-8601 text with `Z` or an offset (or a bare date, read as
    midnight UTC) to a timestamp; anything else, impossible dates included,
    gives NULL. Requires a UTC session time zone for bare dates."""
    s = _col(c).cast("string")
    return F.when(
        s.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(s)
    ).cast("timestamp")


def duration_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds between two instants, each cut to epoch seconds first,
    so 00.900 to 01.100 is one second."""
    return F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))


def duration_ms(start: Column | str, end: Column | str) -> Column:
    """Milliseconds between two instants, each cut to epoch milliseconds."""
    return F.unix_millis(_col(end)) - F.unix_millis(_col(start))


def hms_from_seconds(seconds: Column | str) -> Column:
    """Render whole seconds as `[-]hh:mm:ss`.

    Hours have two digits at least and do not wrap at 24; a negative value is
    prefixed with `-`; NULL stays NULL.
    """
    s = _col(seconds).cast("long")
    a = F.abs(s)
    text = F.format_string(
        "%s%02d:%02d:%02d",
        F.when(s < 0, F.lit("-")).otherwise(F.lit("")),
        int_div(a, F.lit(3600)),
        int_div(a, F.lit(60)) % 60,
        a % 60,
    )
    return F.when(s.isNotNull(), text)


def int_div(a: Column | str, b: Column | str) -> Column:
    """Integer division truncating toward zero (Spark's `div`), exact for
    any long operands; NULL when either side is NULL."""
    return F.call_function("div", _col(a), _col(b))


def hms_from_ms(ms: Column | str) -> Column:
    """Render an integral millisecond duration as `[-]hh:mm:ss`, truncating
    toward zero: -500 ms is `00:00:00`, -60000 ms is `-00:01:00`."""
    return hms_from_seconds(int_div(_col(ms).cast("long"), F.lit(1000)))


def mean_ms_as_hms(sum_ms: Column | str, count: Column | str) -> Column:
    """hh:mm:ss of the mean of `count` millisecond durations summing to
    `sum_ms`. The mean is truncated to whole seconds toward zero in exact
    integer arithmetic; NULL when the count is 0."""
    denom = F.nullif(_col(count).cast("long"), F.lit(0)) * F.lit(1000)
    return hms_from_seconds(int_div(_col(sum_ms).cast("long"), denom))


def calendar_fields(ts: Column | str) -> dict[str, Column]:
    """Calendar attributes of an instant in the UTC session time zone.

    Week is the ISO-8601 week number paired with the calendar year, so
    2024-12-30 has Year 2024 and Week 1.
    """
    t = _col(ts)
    d = F.to_date(t)
    return {
        "CalendarDate": d,
        "Date": d,
        "Year": F.year(t),
        "Month": F.month(t),
        "Week": F.weekofyear(t),
        "Hour": F.hour(t),
    }


def flag_incomplete(*cols: Column | str) -> Column:
    """1 when any of the columns is NULL, else 0."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | _col(c).isNull()
    return cond.cast("int")


def flag_valid(value: Column | str) -> Column:
    """0 when the value is negative, else 1 (NULL and zero are valid)."""
    return F.coalesce(_col(value) >= 0, F.lit(True)).cast("int")


def flag_abandoned(state: Column | str) -> Column:
    """1 when the state is present and not exactly `connected` (case and
    spaces matter); a NULL state is not abandoned."""
    return F.coalesce(_col(state) != F.lit("connected"), F.lit(False)).cast("int")


def flag_long_call(seconds: Column | str, threshold: int = LONG_CALL_SECONDS) -> Column:
    """1 when the duration is strictly above the threshold; NULL gives 0."""
    return F.coalesce(_col(seconds) > threshold, F.lit(False)).cast("int")
