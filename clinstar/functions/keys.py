"""Content keys and display labels of dimension members."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinstar.schema import KEY_SEPARATOR, UNKNOWN_KEY_TEXT, UNKNOWN_LABEL


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_key(cols: Sequence[str | Column], escaped: bool = False) -> Column:
    """Lower-case hex SHA-256 of the trimmed values joined by ``|``, NULL written UNKNOWN.

    ``concat_ws`` skips NULLs, so each part is coalesced first.  By default the
    separator is not escaped, which keeps keys compatible with existing stars
    (``('a|b', 'c')`` and ``('a', 'b|c')`` then share a key); ``escaped=True``
    backslash-escapes ``\\`` and ``|`` inside values so every tuple gets its own key.
    """
    parts = []
    for c in cols:
        v = F.trim(_col(c))
        if escaped:
            v = F.regexp_replace(F.regexp_replace(v, r"\\", r"\\\\"), r"\|", r"\\|")
        parts.append(F.coalesce(v, F.lit(UNKNOWN_KEY_TEXT)))
    return F.sha2(F.concat_ws(KEY_SEPARATOR, *parts), 256)


def label(c: str | Column) -> Column:
    """The display label of an attribute: trimmed, NULL shown as ``Unknown``."""
    return F.coalesce(F.trim(_col(c)), F.lit(UNKNOWN_LABEL))
