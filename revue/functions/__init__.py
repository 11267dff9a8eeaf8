"""Column-level functions: ``Column -> Column`` expressions evaluated in the JVM."""

from revue.functions.columns import (
    as_column,
    category_from_filename,
    date_key,
    day_of_week,
    event_time_millis,
    event_time_seconds,
    is_weekend,
    iso_instant,
    resolve_product_id,
    rounded_ratio,
    sentiment,
    surrogate_key,
    trim_spaces,
    try_int,
)

__all__ = [
    "as_column", "category_from_filename", "date_key", "day_of_week", "event_time_millis",
    "event_time_seconds", "is_weekend", "iso_instant", "resolve_product_id", "rounded_ratio",
    "sentiment", "surrogate_key", "trim_spaces", "try_int",
]
