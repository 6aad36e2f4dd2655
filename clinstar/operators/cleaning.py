"""Raw-to-staging operators: deduplicate, normalize placeholders, type.

Order matters: deduplication runs on the raw text, before cleaning, so rows
that differ only by padding or by ``NA`` against NULL survive separately and
look alike only after cleaning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinstar.functions import clean_value, parse_id, parse_start_date
from clinstar.schema import CONTENT_COLUMNS, ID_COLUMN, staging_schema


def content_digest(cols: Sequence[str]) -> Column:
    """SHA-256 of several text columns; lengths and NULLs are encoded, so only equal rows agree."""
    parts = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c).cast("string")), F.lit("-")) for c in cols]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _one_per_content(raw: DataFrame, id_col: str, content: Sequence[str], within: Sequence[str] = ()) -> DataFrame:
    """The smallest id of each content; columns that nobody reads later don't enter the shuffle."""
    grouped = raw.groupBy(*within, content_digest(content).alias("_content"))
    return grouped.agg(F.min(id_col).alias(id_col), *[F.first(c).alias(c) for c in content]).drop("_content")


def deduplicate_raw(
    raw: DataFrame, id_col: str = ID_COLUMN, content: Sequence[str] = CONTENT_COLUMNS
) -> DataFrame:
    """Keep one row per group of rows equal in every content column (NULL equals NULL).

    The survivor is the smallest id in the id column's own order, which for a
    text id is code-point order (``'10'`` before ``'9'``).  Rows are grouped by
    a digest of their content, so a report moves only the digest and the
    columns it needs.
    """
    return _one_per_content(raw, id_col, list(content)).select(id_col, *content)


def normalize_values(df: DataFrame, content: Sequence[str] = CONTENT_COLUMNS) -> DataFrame:
    """Trim edge spaces and null out placeholder tokens in every content column, in one projection."""
    return df.withColumns({c: clean_value(c, c) for c in content})


def type_staging(df: DataFrame, id_col: str = ID_COLUMN, date_cols: Sequence[str] = ("start_date",)) -> DataFrame:
    """Convert the id to BIGINT and date columns to DATE (already-cleaned input)."""
    cols = {id_col: parse_id(id_col)}
    for c in date_cols:
        cols[c] = parse_start_date(c, already_clean=True)
    return df.withColumns(cols)


def stage_trials(raw: DataFrame) -> DataFrame:
    """Deduplicate, clean and type raw export rows into the staging schema."""
    staged = type_staging(normalize_values(deduplicate_raw(raw)))
    return staged.select(*[F.col(f.name).cast(f.dataType) for f in staging_schema().fields])


def stage_columns(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Some content columns of the staged rows, one row each, for reports that need no id.

    Equal contents have equal columns, so the digest and the columns group alike; without a value to
    pick per group Spark can group by hashing and needs no sort.
    """
    rows = raw.select(content_digest(CONTENT_COLUMNS).alias("_content"), *columns).distinct()
    return rows.select(*[parse_start_date(c).alias(c) if c == "start_date" else clean_value(c, c).alias(c) for c in columns])


def stage_batches(raw: DataFrame, batch_cols: Sequence[str]) -> DataFrame:
    """Stage several export batches at once, each deduplicated within itself only.

    The batch columns join the deduplication key, so copies in different
    batches both survive while copies within one batch collapse.
    """
    batch_cols = list(batch_cols)
    content = list(CONTENT_COLUMNS)
    deduped = _one_per_content(raw, ID_COLUMN, content, within=batch_cols)
    staged = type_staging(normalize_values(deduped))
    return staged.select(
        *batch_cols, *[F.col(f.name).cast(f.dataType) for f in staging_schema().fields]
    )


def clean_and_type(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean and type rows as staging does, without deduplicating them."""
    staged = type_staging(normalize_values(raw))
    return staged.select(*keep, *[F.col(f.name).cast(f.dataType) for f in staging_schema().fields])


def invalid_ids(raw: DataFrame, id_col: str = ID_COLUMN) -> DataFrame:
    """Raw rows whose id does not convert to BIGINT (they would load with a NULL id)."""
    return raw.where(parse_id(id_col).isNull())
