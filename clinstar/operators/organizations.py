"""Sponsor name resolution: map spelling variants of one organization to a single name.

A resolution key is built from each name with built-in string functions:
accents folded, case folded, punctuation and spacing removed, common
abbreviations spelled out and legal-form suffixes (Inc., Ltd., GmbH, ...)
dropped.  Names sharing a key are one organization; its canonical name is
the variant carrying the most trials (ties by name).  Counting per
(key, variant) first keeps a dominant sponsor's rows in map-side partial
aggregates, so no task receives all of its trials.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Latin letters without a decomposition, and the plain letters they are written as.
UNDIVIDED = {"ı": "i", "ł": "l", "ø": "o", "đ": "d", "ħ": "h", "ŧ": "t", "ß": "s"}


def _accents() -> tuple[str, str]:
    """Every accented lower-case Latin letter with a plain one, by Unicode's own decompositions."""
    plain = {chr(c): unicodedata.normalize("NFD", chr(c))[0] for c in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00))}
    plain = {c: p for c, p in plain.items() if p.isascii() and c == c.lower()} | UNDIVIDED
    return "".join(plain), "".join(plain.values())


ACCENTED, PLAIN = _accents()

# Abbreviations spelled out before comparison (whole words only).
ABBREVIATIONS = {
    "univ": "university",
    "hosp": "hospital",
    "ctr": "center",
    "cntr": "center",
    "centre": "center",
    "med": "medical",
    "inst": "institute",
    "natl": "national",
    "intl": "international",
    "dept": "department",
    "assoc": "association",
    "st": "saint",
}

# Legal-form suffixes dropped from the end of a name.
LEGAL_SUFFIXES = ("inc", "incorporated", "llc", "ltd", "limited", "corp", "corporation", "co", "company",
                  "gmbh", "ag", "sa", "plc", "lp", "bv", "nv", "srl", "spa")


def resolution_key(name: Column) -> Column:
    """The name without accents, punctuation, legal form and spaces; a name of signs alone stays as it is."""
    s = F.translate(F.regexp_replace(F.lower(name), r"\p{M}", ""), ACCENTED, PLAIN)
    s = F.regexp_replace(s, r"(?<![\p{L}\p{Nd}])(\p{L})\.", "$1")  # S.A. is SA
    s = F.regexp_replace(s, "&", " and ")
    s = F.regexp_replace(s, r"[^\p{L}\p{Nd}]+", " ")
    s = F.trim(F.regexp_replace(s, " +", " "))
    for short, full in ABBREVIATIONS.items():
        s = F.regexp_replace(s, rf"\b{short}\b", full)
    suffixes = "|".join(LEGAL_SUFFIXES)
    s = F.regexp_replace(s, rf"( ({suffixes}))+$", "")
    s = F.regexp_replace(s, r"^the ", "")
    s = F.regexp_replace(s, " ", "")
    return F.when(s == "", name).otherwise(s)


def resolve_organizations(view: DataFrame, col: str = "organization_full_name") -> DataFrame:
    """One row per name variant: its resolved organization, canonical name, trials and group size."""
    named = view.where(F.col(col).isNotNull() & (F.col(col) != "Unknown"))
    per_variant = named.groupBy(resolution_key(F.col(col)).alias("organization_key"), F.col(col).alias("variant")).agg(
        F.count(F.lit(1)).alias("trials")
    )
    best = Window.partitionBy("organization_key").orderBy(F.col("trials").desc(), F.col("variant").asc())
    whole = Window.partitionBy("organization_key")
    return (
        per_variant.withColumn("canonical_name", F.first("variant").over(best))
        .withColumn("variants", F.count(F.lit(1)).over(whole))
        .withColumn("organization_trials", F.sum("trials").over(whole))
        .select(
            F.col("variant").alias(col),
            "organization_key",
            "canonical_name",
            "trials",
            "variants",
            "organization_trials",
        )
        .orderBy("organization_key", F.col("trials").desc(), col)
    )


def organization_name_resolution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from clinstar.plans.reports import trial_view

    return resolve_organizations(trial_view(spark, source_dir, "organization_full_name"))
