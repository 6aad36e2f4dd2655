"""Value cleaning: edge-space trimming, placeholder tokens and id conversion."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinstar.schema import COLUMN_NULL_TOKENS, NULL_TOKENS

# An id converts when, without edge spaces, it is an optional sign and ASCII digits.
_ID_PATTERN = r"\A[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def placeholder_token(c: str | Column) -> Column:
    """The comparison form of a value: edge spaces (U+0020) removed, lower-cased."""
    return F.lower(F.trim(_col(c)))


def is_placeholder(c: str | Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """True when the value is a placeholder for a missing value (NULL stays NULL)."""
    return placeholder_token(c).isin(list(tokens))


def clean_value(c: str | Column, column_name: str | None = None, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Trim edge spaces and turn placeholders into NULL; other values keep their case.

    Spark's ``trim`` removes only U+0020, so tabs and no-break spaces stay.
    """
    all_tokens = list(tokens) + list(COLUMN_NULL_TOKENS.get(column_name or "", ()))
    trimmed = F.trim(_col(c))
    return F.when(~F.lower(trimmed).isin(all_tokens), trimmed)


def parse_id(c: str | Column) -> Column:
    """Convert a text id to BIGINT: optional sign and digits within range, else NULL."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(_ID_PATTERN), trimmed.try_cast("bigint"))
