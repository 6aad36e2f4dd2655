"""Cleaning, date, id and key expressions on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from clinstar.functions import clean_value, date_form, hash_key, label, parse_id, parse_start_date, sanitize_name
from clinstar.operators import cleaning


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_start_dates(spark):
    values = ["2020-05", "2020", "2020-5-7", "2019-03-14T08:30:00", "2019-03-14 extra", "17/05/2020",
              "20190314", "March 2019", "2021-02-30", "2020-13", " 2020-01-02 ", "\t2020-01-02", "NA", None]
    got = _one(spark, values, parse_start_date)
    d = datetime.date
    assert got == [d(2020, 5, 1), d(2020, 1, 1), d(2020, 5, 7), d(2019, 3, 14), d(2019, 3, 14), None,
                   None, None, None, None, d(2020, 1, 2), None, None, None]
    forms = _one(spark, values, date_form)
    assert forms == ["month", "year", "day", "day", "day", "invalid", "invalid", "invalid", "invalid",
                     "invalid", "day", "invalid", "missing", "missing"]


def test_ids(spark):
    values = [" 123 ", "0123", "123.0", "1e3", "ID-5", "+7", "-3", "99999999999999999999", "", None]
    assert _one(spark, values, parse_id) == [123, 123, None, None, None, 7, -3, None, None, None]


def test_placeholders(spark):
    values = ["  N/A ", "na", "Unknown", "UNKNOWN cause", "null", "None", "", "   ", "\tx\t", " a b "]
    assert _one(spark, values, lambda c: clean_value(c, "conditions")) == [
        None, None, None, "UNKNOWN cause", None, None, None, None, "\tx\t", "a b"]
    assert _one(spark, ["No Phases Listed", "PHASE1"], lambda c: clean_value(c, "phases")) == [None, "PHASE1"]


def test_hash_keys_and_labels(spark):
    df = spark.createDataFrame([("Acme", "INDUSTRY", None)], "a string, b string, c string")
    row = df.select(hash_key(["a", "b", "c"]).alias("k"), label("c").alias("l")).first()
    assert row.k == "fea1af9d00c177d8f5e456aeec0add072cabec19405663d57fd34e37dae1a0c2"
    assert row.l == "Unknown"
    pair = spark.createDataFrame([("a|b", "c"), ("a", "b|c"), (None, None)], "a string, b string")
    keys = [r.k for r in pair.select(hash_key(["a", "b"]).alias("k")).collect()]
    assert keys[0] == keys[1]
    assert keys[2] == "e5137f85e1b2535a9d579f6a8a1b4dc47e36372efff07a4edc1dc76c6dd031ff"
    escaped = [r.k for r in pair.select(hash_key(["a", "b"], escaped=True).alias("k")).collect()]
    assert escaped[0] != escaped[1]


def test_sanitize_names(spark):
    values = ["Brief Title", "BRIEF-TITLE", "__brief  title__", "Ünïcode Näme", "", "x" * 200]
    assert _one(spark, values, sanitize_name) == ["brief_title", "brief_title", "brief_title", "n_code_n_me", "",
                                                  "x" * 128]


def test_dedup_keeps_smallest_text_id_and_is_idempotent(spark):
    # Made-up raw rows: copies that are identical, padded, or NA against NULL.
    cols = ["source_id"] + [f"c{i}" for i in range(3)]
    rows = [("9", "A", None, "x"), ("10", "A", None, "x"), (" 5", "A", None, "x"), ("5", "A", None, "x "),
            ("7", "A", "NA", "x"), ("8", None, None, None), ("6", None, None, None)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    out = cleaning.deduplicate_raw(df, content=cols[1:])
    got = sorted((r[0], r[1], r[2], r[3]) for r in out.collect())
    assert got == sorted([(" 5", "A", None, "x"), ("5", "A", None, "x "), ("7", "A", "NA", "x"), ("6", None, None, None)])
    again = sorted(tuple(r) for r in cleaning.deduplicate_raw(out, content=cols[1:]).collect())
    assert again == got
