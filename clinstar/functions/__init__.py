"""Column expressions shared by the operators; all are Spark built-ins."""

from clinstar.functions.cleaning import clean_value, is_placeholder, parse_id, placeholder_token
from clinstar.functions.dates import date_form, date_key, parse_start_date
from clinstar.functions.keys import hash_key, label
from clinstar.functions.names import sanitize_name

__all__ = [
    "clean_value",
    "is_placeholder",
    "parse_id",
    "placeholder_token",
    "date_form",
    "date_key",
    "parse_start_date",
    "hash_key",
    "label",
    "sanitize_name",
]
