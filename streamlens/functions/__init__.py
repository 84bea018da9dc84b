"""Reusable column expressions (built-ins only, no Python evaluation)."""

from streamlens.functions.parsing import (
    access_log_utc_timestamp,
    decimal_number,
    integer_number,
    iso_utc_timestamp,
    quote_date,
    split_on_spaces,
    truncate_to_minute,
    utc_hour,
    utc_minute,
)

__all__ = [
    "access_log_utc_timestamp",
    "decimal_number",
    "integer_number",
    "iso_utc_timestamp",
    "quote_date",
    "split_on_spaces",
    "truncate_to_minute",
    "utc_hour",
    "utc_minute",
]
