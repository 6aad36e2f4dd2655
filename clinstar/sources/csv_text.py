"""Split landed CSV documents into records inside Spark tasks.

Each landed file is one row (name, landing time, whole text).  Files are
bounded in size, so a task parses whole files with Python's ``csv`` module on
Arrow batches (``mapInPandas``); Spark distributes the files and everything
after the split -- header checks, column matching, typing -- is built-in
expressions.  Rules: comma separator, ``"`` quoting with doubled quotes inside,
records ending at LF or CRLF outside quotes, blank lines skipped, and an empty
field (quoted or not) read as NULL.  A lone CR is part of its field, fields may
have any length, and an empty file has an empty header.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from clinstar.sources.shipping import ship_by_value

RECORD_SCHEMA = (
    "file_name string, landed_at timestamp, record_no bigint, header array<string>, fields array<string>"
)


def _records(text: str) -> list[list[str | None]]:
    csv.field_size_limit(sys.maxsize)
    # csv ends records at a lone CR too, so a character that the text doesn't use stands in for it.
    mark = next(c for c in map(chr, range(0xE000, 0x110000)) if c not in text)
    text = re.sub("\r(?!\n)", mark, text)
    records = csv.reader(io.StringIO(text, newline=""), delimiter=",", quotechar='"', doublequote=True, strict=False)
    return [[v.replace(mark, "\r") or None for v in record] for record in records if record]


def _split_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for files in batches:
        for name, landed, content in zip(files["file_name"], files["landed_at"], files["content"], strict=True):
            records = _records(content or "") or [[]]
            header = [v or "" for v in records[0]]
            yield pd.DataFrame(
                {
                    "file_name": name,
                    "landed_at": pd.Series([landed] * len(records), dtype="datetime64[us]"),
                    "record_no": range(len(records)),
                    "header": [header] * len(records),
                    "fields": records,
                }
            )


def split_records(files: DataFrame) -> DataFrame:
    """One row per record of every file: record 0 is the header, data records count from 1.

    Each row carries its file's raw header names, so later steps match columns
    by name without joining back to the file.
    """
    ship_by_value(__name__)
    return files.select("file_name", "landed_at", "content").mapInPandas(_split_batches, RECORD_SCHEMA)
