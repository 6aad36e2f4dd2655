"""Column lists, table schemas and the trial star description.

Trial column names live here (and in the presets that use them) so the
operators stay generic over any star described by :class:`StarSpec`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 16 content columns of a registry export, in export order.
CONTENT_COLUMNS: tuple[str, ...] = (
    "organization_full_name",
    "organization_class",
    "responsible_party",
    "brief_title",
    "full_title",
    "overall_status",
    "start_date",
    "standard_age",
    "conditions",
    "primary_purpose",
    "interventions",
    "intervention_description",
    "study_type",
    "phases",
    "outcome_measure",
    "medical_subject_headings",
)

ID_COLUMN = "source_id"
RAW_COLUMNS: tuple[str, ...] = (ID_COLUMN, *CONTENT_COLUMNS)
TEXT_CONTENT_COLUMNS: tuple[str, ...] = tuple(c for c in CONTENT_COLUMNS if c != "start_date")

# Placeholder values that mean "missing", compared after trimming and lower-casing.
NULL_TOKENS: tuple[str, ...] = ("", "unknown", "n/a", "na", "null", "none")
# Column-specific placeholders, compared the same way.
COLUMN_NULL_TOKENS: dict[str, tuple[str, ...]] = {"phases": ("no phases listed",)}

# Label shown for a missing dimension attribute, and the text hashed in its place.
UNKNOWN_LABEL = "Unknown"
UNKNOWN_KEY_TEXT = "UNKNOWN"
KEY_SEPARATOR = "|"

# The calendar the reports slice on: 1990-01-01 to 2024-12-31, both ends included.
CALENDAR_START = "1990-01-01"
CALENDAR_END = "2024-12-31"
SLICE_END_EXCLUSIVE = "2025-01-01"


def raw_schema() -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])


def staging_schema() -> T.StructType:
    fields = [T.StructField(ID_COLUMN, T.LongType(), True)]
    for c in CONTENT_COLUMNS:
        fields.append(T.StructField(c, T.DateType() if c == "start_date" else T.StringType(), True))
    return T.StructType(fields)


UPDATE_META_COLUMNS: tuple[str, ...] = ("batch_no", "exported_at", "landed_at")


@dataclass(frozen=True)
class DimensionSpec:
    """An entity dimension: distinct staged tuples under a SHA-256 content key.

    ``columns`` pairs each staged column with its name in the dimension, in
    hash order.
    """

    name: str
    short_name: str
    key: str
    columns: tuple[tuple[str, str], ...]

    @property
    def source_columns(self) -> tuple[str, ...]:
        return tuple(src for src, _ in self.columns)

    @property
    def label_columns(self) -> tuple[str, ...]:
        return tuple(dst for _, dst in self.columns)


@dataclass(frozen=True)
class StarSpec:
    """A star: entity dimensions, the fact's own attributes and its id/date."""

    dimensions: tuple[DimensionSpec, ...]
    fact_name: str
    fact_id: str
    source_id: str
    date_column: str
    fact_attributes: tuple[str, ...]
    calendar_name: str = "dim_date"
    staging_name: str = "stg_trials"
    raw_name: str = "raw_trials"
    extra: dict = field(default_factory=dict)

    def dimension(self, short_name: str) -> DimensionSpec:
        for d in self.dimensions:
            if d.short_name == short_name or d.name == short_name:
                return d
        raise KeyError(short_name)

    @property
    def label_columns(self) -> tuple[str, ...]:
        return tuple(c for d in self.dimensions for c in d.label_columns)


TRIAL_STAR = StarSpec(
    dimensions=(
        DimensionSpec(
            "dim_organization",
            "organization",
            "organization_key",
            (
                ("organization_full_name", "organization_full_name"),
                ("organization_class", "organization_class"),
                ("responsible_party", "responsible_party"),
            ),
        ),
        DimensionSpec(
            "dim_condition",
            "condition",
            "condition_key",
            (("conditions", "condition_name"), ("medical_subject_headings", "medical_subject_headings")),
        ),
        DimensionSpec(
            "dim_intervention",
            "intervention",
            "intervention_key",
            (("interventions", "intervention_name"), ("intervention_description", "intervention_description")),
        ),
        DimensionSpec(
            "dim_study",
            "study",
            "study_key",
            (("brief_title", "study_short_title"), ("full_title", "study_official_title")),
        ),
    ),
    fact_name="fact_clinical_trial",
    fact_id="trial_id",
    source_id=ID_COLUMN,
    date_column="start_date",
    fact_attributes=(
        "overall_status",
        "study_type",
        "phases",
        "primary_purpose",
        "standard_age",
        "outcome_measure",
    ),
)

# The attributes a report user may select, in the selector's order (ordinal 0..15).
SELECTABLE_ATTRIBUTES: tuple[str, ...] = (
    "phases",
    "primary_purpose",
    "overall_status",
    "outcome_measure",
    "standard_age",
    "study_type",
    "condition_name",
    "medical_subject_headings",
    "intervention_description",
    "intervention_name",
    "organization_full_name",
    "responsible_party",
    "organization_class",
    "study_official_title",
    "study_short_title",
    "start_date",
)

# Staged columns with few, fixed codes.
CODED_ATTRIBUTES: tuple[str, ...] = (
    "organization_class",
    "responsible_party",
    "overall_status",
    "standard_age",
    "primary_purpose",
    "study_type",
    "phases",
)

FACT_COLUMNS: tuple[str, ...] = (
    "trial_id",
    "date_key",
    "start_date",
    "organization_key",
    "condition_key",
    "intervention_key",
    "study_key",
    "overall_status",
    "study_type",
    "phases",
    "primary_purpose",
    "standard_age",
    "outcome_measure",
)


def fact_schema() -> T.StructType:
    types = {"trial_id": T.LongType(), "date_key": T.IntegerType(), "start_date": T.DateType()}
    return T.StructType([T.StructField(c, types.get(c, T.StringType()), True) for c in FACT_COLUMNS])


def dimension_schema(spec: DimensionSpec) -> T.StructType:
    return T.StructType(
        [T.StructField(spec.key, T.StringType(), True)]
        + [T.StructField(c, T.StringType(), True) for c in spec.label_columns]
    )


def calendar_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("date_key", T.IntegerType(), True),
            T.StructField("date_value", T.DateType(), True),
            T.StructField("year", T.IntegerType(), True),
            T.StructField("month", T.IntegerType(), True),
            T.StructField("month_name", T.StringType(), True),
            T.StructField("quarter", T.IntegerType(), True),
            T.StructField("week", T.IntegerType(), True),
            T.StructField("day", T.IntegerType(), True),
            T.StructField("day_name", T.StringType(), True),
            T.StructField("is_weekend", T.BooleanType(), True),
        ]
    )
