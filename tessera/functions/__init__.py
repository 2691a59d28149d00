"""Column expressions for cleaning feeds and deriving calendar attributes."""

from tessera.functions.dates import (
    calendar_columns,
    is_day_first_timestamp,
    month_start,
    parse_day_first_date,
    parse_day_first_timestamp,
    timestamp_literal,
    trailing_month_window,
)
from tessera.functions.numbers import (
    amount_out_of_bounds,
    in_range,
    is_integer,
    parse_integer,
    parse_locale_amount,
)
from tessera.functions.text import (
    has_text,
    map_modality,
    normalize_text,
    null_token,
    strip_text,
    zero_pad_code,
)

__all__ = [
    "amount_out_of_bounds", "calendar_columns", "has_text", "in_range", "is_day_first_timestamp", "is_integer",
    "map_modality", "month_start",
    "normalize_text", "null_token", "parse_day_first_date", "parse_day_first_timestamp",
    "parse_integer", "parse_locale_amount", "strip_text", "timestamp_literal",
    "trailing_month_window", "zero_pad_code",
]
