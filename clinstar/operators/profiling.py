"""Profiles of the raw and staging layers: duplicates, placeholders, ids and distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinstar.functions import clean_value, date_form, parse_id, parse_start_date, placeholder_token
from clinstar.schema import CONTENT_COLUMNS, ID_COLUMN, TEXT_CONTENT_COLUMNS


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"))


def duplicate_profile(raw: DataFrame, content: Sequence[str] = CONTENT_COLUMNS) -> DataFrame:
    """Total rows, rows distinct on the content columns, and the duplicates between them (one scan)."""
    content = list(content)
    groups = raw.groupBy(F.xxhash64(*content).alias("_h"), *content).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select(
        "total_rows",
        "distinct_rows",
        (F.col("total_rows") - F.col("distinct_rows")).alias("duplicate_rows"),
        F.when(F.col("total_rows") > 0, (F.col("total_rows") - F.col("distinct_rows")) / F.col("total_rows"))
        .cast("double")
        .alias("duplicate_share"),
    )


def null_token_profile(raw: DataFrame, content: Sequence[str] = CONTENT_COLUMNS) -> DataFrame:
    """Per content column and placeholder form, how many raw values cleaning turns into NULL."""
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    placeholder_token(c).alias("token"),
                    (F.col(c).isNotNull() & clean_value(c, c).isNull()).alias("is_token"),
                    F.col(c).isNull().alias("is_null"),
                )
                for c in content
            ]
        )
    ).alias("v")
    rows = raw.select(stacked).select("v.*").where(F.col("is_token") | F.col("is_null"))
    return (
        rows.groupBy("column_name", "token")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("column_name", F.col("token").asc_nulls_first())
    )


def start_date_forms(raw: DataFrame, col: str = "start_date") -> DataFrame:
    """Each distinct raw date text with its parsed date, its form and its row count."""
    return (
        raw.groupBy(F.col(col).alias("raw_text"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "raw_text",
            parse_start_date("raw_text").alias("start_date"),
            date_form("raw_text").alias("form"),
            "rows",
        )
        .orderBy(F.col("raw_text").asc_nulls_first())
    )


def id_uniqueness(stg: DataFrame, col: str = ID_COLUMN) -> DataFrame:
    """Rows, distinct ids (NULL one value), NULL ids, and whether ids are unique."""
    return stg.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(col)).alias("distinct_ids"),
        F.count_if(F.col(col).isNull()).alias("null_ids"),
    ).withColumn("unique", F.col("rows") == F.col("distinct_ids"))


def value_counts(stg: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Frequency of each value of several columns, stacked: attribute, value, trials."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("value")) for c in cols])
    ).alias("v")
    return (
        stg.select(stacked)
        .select("v.*")
        .groupBy("attribute", "value")
        .agg(F.count(F.lit(1)).alias("trials"))
        .orderBy("attribute", F.col("trials").desc(), F.col("value").asc_nulls_last())
    )


def labelled_counts(stg: DataFrame, col: str, label: str = "Unknown") -> DataFrame:
    """Frequency of a column's values with NULL shown as ``label``, most first."""
    return (
        stg.groupBy(F.coalesce(F.col(col), F.lit(label)).alias(col))
        .agg(F.count(F.lit(1)).alias("trials"))
        .orderBy(F.col("trials").desc(), F.col(col).asc())
    )


def combination_count(stg: DataFrame, a: str, b: str, names: Sequence[str]) -> DataFrame:
    """Distinct (a, b) pairs and distinct values of each, NULL counted as a value."""
    return stg.agg(
        F.count_distinct(F.struct(a, b)).alias(names[0]),
        F.count_distinct(F.struct(a)).alias(names[1]),
        F.count_distinct(F.struct(b)).alias(names[2]),
    )


def year_histogram(stg: DataFrame, col: str = "start_date") -> DataFrame:
    """Rows per start year as text (first four characters of yyyy-MM-dd), newest first, NULL last."""
    year = F.substring(F.date_format(F.col(col), "yyyy-MM-dd"), 1, 4).alias("start_year")
    return stg.groupBy(year).agg(F.count(F.lit(1)).alias("trials")).orderBy(F.col("start_year").desc_nulls_last())


def padded_date_bounds(stg: DataFrame, col: str = "start_date", days: int = 365) -> DataFrame:
    """Earliest date minus ``days`` and latest date plus ``days``."""
    return stg.agg(F.min(col).alias("min_start_date"), F.max(col).alias("max_start_date")).select(
        "min_start_date",
        "max_start_date",
        F.date_sub("min_start_date", days).alias("padded_from"),
        F.date_add("max_start_date", days).alias("padded_to"),
    )


def filter_year(stg: DataFrame, year: int = 2050, col: str = "start_date") -> DataFrame:
    """Rows whose date falls in ``year``, as a half-open date range the scan can push down."""
    lo = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    hi = F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))
    return stg.where((F.col(col) >= lo) & (F.col(col) < hi))


def outlier_date_lookup(
    raw: DataFrame, stg: DataFrame, start: str = "1990-01-01", end: str = "2024-12-31"
) -> DataFrame:
    """Raw rows behind staged trials dated outside ``[start, end]``, raw text beside the parsed date.

    The selected ids are a filtered slice of staging; they are joined back to
    the raw rows on the converted id (a shuffle join, since their number grows
    with the data).
    """
    d = F.col("start_date")
    picked = stg.where(
        F.col(ID_COLUMN).isNotNull() & ((d < F.to_date(F.lit(start))) | (d > F.to_date(F.lit(end))))
    )
    # Ids such as '0123' and '123' convert alike; the earliest date then stands for the id.
    picked = picked.groupBy(F.col(ID_COLUMN).alias("_id")).agg(F.min("start_date").alias("start_date"))
    rawk = raw.select(
        F.col(ID_COLUMN).alias("source_id"),
        F.col("start_date").alias("raw_start_date"),
        parse_id(ID_COLUMN).alias("_id"),
    ).where(F.col("_id").isNotNull())
    return (
        rawk.join(picked, "_id")
        .select("source_id", "raw_start_date", "start_date", F.year("start_date").alias("start_year"))
        .orderBy("_id", "source_id")
    )


def preview(stg: DataFrame, n: int = 10, col: str = ID_COLUMN) -> DataFrame:
    """The ``n`` rows with the smallest ids (NULL ids last): a fixed preview, a top-k by design."""
    return stg.orderBy(F.col(col).asc_nulls_last()).limit(n)


def _fold(c: str):
    # lower() maps these two capitals by context or to two letters; simple case mapping doesn't.
    simple = F.lower(F.translate(F.col(c), "İΣ", "iσ"))
    return F.trim(F.regexp_replace(simple, r"(?U)\s+", " "))


def case_folded_cardinality(stg: DataFrame, cols: Sequence[str] = TEXT_CONTENT_COLUMNS) -> DataFrame:
    """Exact and case/space-folded distinct counts of text columns, and how many values merge."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("exact"), _fold(c).alias("folded")) for c in cols])
    ).alias("v")
    vals = stg.select(stacked).select("v.*").where(F.col("exact").isNotNull())
    # Distinct exact values first (map-side), then both counts from that smaller set.
    distinct = vals.distinct()
    counts = distinct.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("exact_values"), F.count_distinct("folded").alias("folded_values")
    )
    names = F.broadcast(
        stg.sparkSession.createDataFrame([(i, c) for i, c in enumerate(cols)], "ordinal int, column_name string")
    )
    return (
        names.join(counts, "column_name", "left")
        .select(
            "ordinal",
            "column_name",
            F.coalesce("exact_values", F.lit(0)).cast("bigint").alias("exact_values"),
            F.coalesce("folded_values", F.lit(0)).cast("bigint").alias("folded_values"),
        )
        .withColumn("merged_values", F.col("exact_values") - F.col("folded_values"))
        .orderBy("ordinal")
        .drop("ordinal")
    )
