"""Column-name cleaning for landed export headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_NAME_LENGTH = 128


def sanitize_name(c: str | Column, max_len: int = MAX_NAME_LENGTH) -> Column:
    """Lower-case, turn each run outside ``a-z0-9`` into one ``_``, strip edge ``_``, cut.

    Non-ASCII letters count as outside ``a-z``; the result may be empty.
    """
    col = F.col(c) if isinstance(c, str) else c
    s = F.regexp_replace(F.lower(col), "[^a-z0-9]+", "_")
    s = F.regexp_replace(s, "^_+|_+$", "")
    return F.substring(s, 1, max_len)
