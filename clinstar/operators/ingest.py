"""Raw ingestion of landed export files: header audit, name cleaning, record validation.

A file is accepted when its cleaned header names exactly the expected raw
columns, each once, with the id column first; its records are then matched to
columns by name, whatever their order.  Records with the wrong field count
and files with unexpected headers are set aside, never half loaded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinstar.functions import sanitize_name
from clinstar.schema import ID_COLUMN, RAW_COLUMNS


def _sanitize_lambda(x: Column) -> Column:
    return sanitize_name(x)


def clean_header(header: Column) -> Column:
    """Cleaned names of a raw header; an empty first name becomes the id column."""
    return F.transform(
        header,
        lambda x, i: F.when((i == 0) & (_sanitize_lambda(x) == ""), F.lit(ID_COLUMN)).otherwise(_sanitize_lambda(x)),
    )


def _audit_columns(expected: Sequence[str]) -> list[Column]:
    exp = F.array(*[F.lit(c) for c in expected])
    names = F.col("clean_header")
    non_empty = F.filter(names, lambda x: x != "")
    duplicated = F.array_distinct(
        F.filter(non_empty, lambda x: F.size(F.filter(names, lambda y: y == x)) > 1)
    )
    empty_names = F.size(F.filter(F.slice(names, F.lit(2), F.size(names)), lambda x: x == ""))
    return [
        F.size(names).alias("header_columns"),
        F.array_sort(F.array_except(exp, names)).alias("missing"),
        F.array_sort(F.array_distinct(F.filter(non_empty, lambda x: ~F.array_contains(exp, x)))).alias("unexpected"),
        F.array_sort(duplicated).alias("duplicated"),
        empty_names.alias("empty_names"),
    ]


def header_audit(records: DataFrame, expected: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """One row per file: header size, missing, unexpected and repeated names, and acceptance."""
    headers = records.where(F.col("record_no") == 0).select(
        "file_name", clean_header(F.col("header")).alias("clean_header")
    )
    audited = headers.select("file_name", "clean_header", *_audit_columns(expected))
    accepted = (
        (F.size("missing") == 0)
        & (F.size("unexpected") == 0)
        & (F.size("duplicated") == 0)
        & (F.col("empty_names") == 0)
        & (F.get("clean_header", F.lit(0)) == F.lit(ID_COLUMN))
    )
    return audited.select(
        "file_name",
        F.col("header_columns").cast("int"),
        "missing",
        "unexpected",
        "duplicated",
        F.col("empty_names").cast("int"),
        F.coalesce(accepted, F.lit(False)).alias("accepted"),
    )


def header_spellings(records: DataFrame) -> DataFrame:
    """Each distinct raw header name (the empty first name excluded) with its cleaned name and file count."""
    names = records.where(F.col("record_no") == 0).select(
        "file_name", F.posexplode("header").alias("pos", "raw_name")
    ).where(~((F.col("pos") == 0) & (F.col("raw_name") == "")))
    return (
        names.groupBy("raw_name")
        .agg(F.count_distinct("file_name").alias("files"))
        .select("raw_name", sanitize_name("raw_name").alias("clean_name"), "files")
        .orderBy("raw_name")
    )


def _with_acceptance(records: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Records with the cleaned header and the file's acceptance, computed per row (no join)."""
    with_clean = records.withColumn("clean_header", clean_header(F.col("header")))
    cols = _audit_columns(expected)
    audited = with_clean.select("*", *cols)
    accepted = (
        (F.size("missing") == 0)
        & (F.size("unexpected") == 0)
        & (F.size("duplicated") == 0)
        & (F.col("empty_names") == 0)
        & (F.get("clean_header", F.lit(0)) == F.lit(ID_COLUMN))
    )
    return audited.withColumn("accepted", F.coalesce(accepted, F.lit(False)))


def malformed_records(records: DataFrame, expected: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Records of accepted files whose field count differs from the header's."""
    rows = _with_acceptance(records.where(F.col("record_no") > 0), expected)
    return rows.where(F.col("accepted") & (F.size("fields") != F.col("header_columns"))).select(
        "file_name",
        "record_no",
        F.size("fields").cast("int").alias("fields"),
        F.col("header_columns").cast("int").alias("expected"),
        F.element_at("fields", 1).alias("source_id"),
    )


def raw_rows(records: DataFrame, expected: Sequence[str] = RAW_COLUMNS, keep: Sequence[str] = ()) -> DataFrame:
    """Accepted records as raw rows: source file plus the expected columns, matched by name."""
    rows = _with_acceptance(records.where(F.col("record_no") > 0), expected)
    good = rows.where(F.col("accepted") & (F.size("fields") == F.col("header_columns")))
    picked = [
        F.element_at("fields", F.array_position("clean_header", F.lit(c)).cast("int")).alias(c) for c in expected
    ]
    return good.select(F.col("file_name").alias("source_file"), *keep, *picked)


def quarantined_records(records: DataFrame, expected: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Every record set aside: those of rejected files and those with a wrong field count."""
    rows = _with_acceptance(records.where(F.col("record_no") > 0), expected)
    bad = rows.where(~F.col("accepted") | (F.size("fields") != F.col("header_columns")))
    reason = F.when(~F.col("accepted"), F.lit("file rejected")).otherwise(F.lit("field count"))
    return bad.select("file_name", "record_no", reason.alias("reason"), "fields")
