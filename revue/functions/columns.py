"""Scalar expressions used across the layers.

All of them are plain Spark SQL expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revue.config import CATEGORIES


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def resolve_product_id(product_id: Column | str = "product_id",
                       asin: Column | str = "asin") -> Column:
    """The product id, falling back to ``asin`` on bulk-dump rows."""
    return F.coalesce(as_column(product_id), as_column(asin))


def category_from_filename(category: Column | str, file_name: Column | str,
                           labels: Sequence[str] = CATEGORIES) -> Column:
    """Fill a null category from the landed file's name.

    The first label the name contains wins (case-sensitive); a name holding no
    label leaves the category null.
    """
    name = as_column(file_name)
    guess = None
    for label in labels:
        guess = (F.when(name.contains(label), F.lit(label)) if guess is None
                 else guess.when(name.contains(label), F.lit(label)))
    return F.coalesce(as_column(category), guess)


def sentiment(rating: Column | str = "rating") -> Column:
    """positive from 4 stars, neutral at exactly 3, negative otherwise (so 3.5 is negative)."""
    r = as_column(rating)
    return (F.when(r >= 4.0, F.lit("positive"))
            .when(r == 3.0, F.lit("neutral"))
            .otherwise(F.lit("negative")))


# The first and last millisecond that a date from year 1 to 9999 can hold.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def event_time_millis(ms: Column | str = "timestamp") -> Column:
    """Epoch milliseconds to a timestamp, keeping the milliseconds; null outside years 1 to 9999."""
    m = as_column(ms)
    return F.when(m.between(FIRST_MS, LAST_MS), F.timestamp_millis(m))


def event_time_seconds(ms: Column | str = "timestamp") -> Column:
    """Epoch milliseconds to a timestamp truncated toward zero to whole seconds.

    Null outside years 1 to 9999.
    """
    m = as_column(ms)
    return F.when(m.between(FIRST_MS, LAST_MS), F.timestamp_millis(m - m % 1000))


def day_of_week(ts: Column | str) -> Column:
    """1 = Sunday ... 7 = Saturday."""
    return F.dayofweek(as_column(ts))


def date_key(ts: Column | str) -> Column:
    """Integer ``yyyyMMdd`` key of a timestamp's date, computed arithmetically."""
    t = as_column(ts)
    return (F.year(t) * 10000 + F.month(t) * 100 + F.dayofmonth(t)).cast(T.IntegerType())


def is_weekend(ts: Column | str) -> Column:
    return day_of_week(ts).isin(1, 7)


def trim_spaces(c: Column | str) -> Column:
    """Strip outer spaces only; tabs and other white space stay."""
    return F.trim(as_column(c))


def try_int(c: Column | str) -> Column:
    """Narrow to int; values beyond the 32-bit range become null instead of failing."""
    return as_column(c).try_cast(T.IntegerType())


def surrogate_key(user_id: Column | str, product_id: Column | str, ts: Column | str,
                  rating: Column | str) -> Column:
    """SHA-256 hex of user, product, second-precision time and float rating, joined by '|'."""
    return F.sha2(F.concat_ws(
        "|",
        as_column(user_id),
        as_column(product_id),
        F.date_format(as_column(ts), "yyyy-MM-dd HH:mm:ss"),
        as_column(rating).cast(T.FloatType()).cast(T.StringType()),
    ), 256)


def rounded_ratio(numerator: Column | str, denominator: Column | str, digits: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``digits`` decimals.

    Rounds from the exact ratio: the numerator is taken as a decimal with nine
    fraction digits and the quotient is found with an exact remainder,
    so no binary floating-point step can move a value across a rounding
    boundary. A null or zero denominator gives null.
    """
    num = as_column(numerator).cast(T.DecimalType(30, 9))
    den = as_column(denominator).cast(T.DecimalType(20, 0))
    shifted = F.abs(num) * F.lit(10 ** digits)
    rest = shifted % den
    whole = (shifted - rest) / den
    magnitude = whole + F.when(rest * 2 >= den, F.lit(1)).otherwise(F.lit(0))
    value = (F.signum(num) * magnitude / F.lit(10 ** digits)).cast(T.DoubleType())
    return F.when(den > 0, value)


# ISO-8601 date-time with a seconds field, an optional fraction and a zone offset.
ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"


def iso_instant(text: Column | str) -> Column:
    """The instant of an ISO-8601 time that carries a zone offset; null otherwise."""
    t = as_column(text)
    return F.when(t.rlike(ISO_WITH_OFFSET), t.try_cast(T.TimestampType()))
