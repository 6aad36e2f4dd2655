"""What became of every raw row and every landed file: dropped, set aside, staged or reported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinstar.functions import parse_id, parse_start_date
from clinstar.operators import ingest
from clinstar.operators.cleaning import content_digest
from clinstar.schema import CALENDAR_END, CALENDAR_START, CONTENT_COLUMNS, ID_COLUMN, RAW_COLUMNS


def record_lineage(raw: DataFrame) -> DataFrame:
    """For each raw row the row that deduplication keeps in its place, its trial, date and outcome.

    Outcomes: ``duplicate``, ``undated``, ``outside_calendar`` or ``reported``, the first that applies.
    Copies find the kept row by a digest of their content, so no long text is shuffled, and a large
    group of copies is grouped before the shuffle and may be split in the join.
    """
    rows = raw.select(ID_COLUMN, parse_start_date("start_date").alias("start_date"), content_digest(CONTENT_COLUMNS).alias("_content"))
    kept = rows.groupBy("_content").agg(F.min(ID_COLUMN).alias("kept_source_id"))
    inside = F.col("start_date").between(F.to_date(F.lit(CALENDAR_START)), F.to_date(F.lit(CALENDAR_END)))
    outcome = (
        F.when(F.col(ID_COLUMN) != F.col("kept_source_id"), "duplicate")
        .when(F.col("start_date").isNull(), "undated")
        .when(~inside, "outside_calendar")
        .otherwise("reported")
    )
    return rows.join(kept, "_content").select(
        ID_COLUMN, "kept_source_id", parse_id("kept_source_id").alias("trial_id"), "start_date", outcome.alias("outcome")
    )


def file_reconciliation(records: DataFrame) -> DataFrame:
    """Per landed file, where its records went: set aside, dropped as duplicates or staged.

    ``records`` are split files (one row per record, the header included), so empty and rejected files
    have a row too.  Of equal rows in several files the one with the smallest id stays (a missing id
    first), then the one that landed first, then the one of the smaller file name.
    """
    wrong_size = F.size("fields") != F.size("header")
    data = F.col("record_no") > 0
    files = records.groupBy("file_name", "landed_at").agg(
        F.count_if(data).alias("records"), F.count_if(data & wrong_size).alias("malformed_records")
    )
    accepted = ingest.header_audit(records).select("file_name", "accepted")

    rows = ingest.raw_rows(records, RAW_COLUMNS, keep=["landed_at"]).select(
        "source_file", F.struct(ID_COLUMN, "landed_at", "source_file").alias("_row"), content_digest(CONTENT_COLUMNS).alias("_content")
    )
    loaded = rows.groupBy("source_file").agg(F.count("*").alias("raw_rows"))
    staged = (
        rows.groupBy("_content").agg(F.min("_row").alias("_row"))
        .groupBy("_row.source_file")
        .agg(F.count("*").alias("staged_rows"), F.count_if(parse_id(F.col(f"_row.{ID_COLUMN}")).isNull()).alias("null_ids"))
    )
    counts = loaded.join(staged, "source_file", "left").withColumnRenamed("source_file", "file_name")
    number = {c: F.coalesce(c, F.lit(0)).alias(c) for c in ("raw_rows", "staged_rows", "null_ids")}
    return files.join(accepted, "file_name").join(counts, "file_name", "left").select(
        "file_name", "landed_at", "accepted", "records", "malformed_records",
        number["raw_rows"],
        (F.coalesce("raw_rows", F.lit(0)) - F.coalesce("staged_rows", F.lit(0))).alias("duplicate_rows"),
        number["staged_rows"],
        number["null_ids"],
    )
