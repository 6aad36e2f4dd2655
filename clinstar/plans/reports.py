"""Report and profiling jobs: each reads the registry tables from a folder and returns a DataFrame.

Every job takes ``(spark, source_dir)`` where ``source_dir`` holds the tables
as ``<name>.parquet``.  Star-based jobs derive staging and the trial view
lazily from the raw export, so Catalyst sees one plan from the scan to the
answer and prunes every column the answer does not need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinstar.operators import audits, cleaning, lineage, profiling, reports, requests, star
from clinstar.schema import SELECTABLE_ATTRIBUTES, TRIAL_STAR
from clinstar.sources.registry import read_report_requests, read_trial_export
from clinstar.sources.shared import keep


def staging(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.stage_trials(read_trial_export(spark, source_dir))


def trial_view(spark: SparkSession, source_dir: str, *attributes: str) -> DataFrame:
    """The staged trials' dates and the named attributes, which are all that a report reads."""
    return star.attribute_view(read_trial_export(spark, source_dir), attributes)


def calendar(spark: SparkSession) -> DataFrame:
    return star.dim_date(spark)


def sliced_view(spark: SparkSession, source_dir: str, *attributes: str) -> DataFrame:
    return reports.slice_dates(trial_view(spark, source_dir, *attributes), calendar(spark))


# -- raw and staging ------------------------------------------------------------

def deduplicate_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.deduplicate_raw(read_trial_export(spark, source_dir))


def record_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of each raw row: the trial it loads as, and whether the default report counts it."""
    return lineage.record_lineage(read_trial_export(spark, source_dir))


def normalize_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.normalize_values(read_trial_export(spark, source_dir))


def parse_start_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.start_date_forms(read_trial_export(spark, source_dir))


def duplicate_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.duplicate_profile(read_trial_export(spark, source_dir))


def null_token_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.null_token_profile(read_trial_export(spark, source_dir))


def id_uniqueness(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.id_uniqueness(staging(spark, source_dir))


def staging_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.value_counts(staging(spark, source_dir), ["standard_age", "study_type"])


def status_counts_labelled(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.labelled_counts(staging(spark, source_dir), "overall_status")


def title_pair_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.combination_count(
        staging(spark, source_dir), "brief_title", "full_title", ["title_pairs", "short_titles", "official_titles"]
    )


def start_year_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.year_histogram(staging(spark, source_dir))


def padded_date_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.padded_date_bounds(staging(spark, source_dir))


def suspect_year_rows(spark: SparkSession, source_dir: str, year: int = 2050) -> DataFrame:
    return profiling.filter_year(staging(spark, source_dir), year)


def outlier_date_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_trial_export(spark, source_dir)
    return profiling.outlier_date_lookup(raw, cleaning.stage_trials(raw))


def staged_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.preview(staging(spark, source_dir))


def case_folded_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.case_folded_cardinality(staging(spark, source_dir))


# -- star members -----------------------------------------------------------------

def condition_intervention_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.condition_intervention_pairs(staging(spark, source_dir))


def trial_business_view(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.business_view(staging(spark, source_dir), calendar(spark))


# -- report breakdowns ------------------------------------------------------------

def trial_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.count_rows(trial_view(spark, source_dir), calendar(spark))


def _count_by(spark: SparkSession, source_dir: str, attr: str) -> DataFrame:
    return reports.count_by(trial_view(spark, source_dir, attr), attr)


def trials_by_phase(spark: SparkSession, source_dir: str) -> DataFrame:
    return _count_by(spark, source_dir, "phases")


def trials_by_purpose(spark: SparkSession, source_dir: str) -> DataFrame:
    return _count_by(spark, source_dir, "primary_purpose")


def trials_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return _count_by(spark, source_dir, "overall_status")


def trials_by_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    return _count_by(spark, source_dir, "outcome_measure")


def trials_by_age_group(spark: SparkSession, source_dir: str) -> DataFrame:
    return _count_by(spark, source_dir, "standard_age")


def trials_by_study_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return _count_by(spark, source_dir, "study_type")


def trials_by_organization_class(spark: SparkSession, source_dir: str) -> DataFrame:
    return _count_by(spark, source_dir, "organization_class")


def trials_by_responsible_party(spark: SparkSession, source_dir: str) -> DataFrame:
    return _count_by(spark, source_dir, "responsible_party")


def trials_by_intervention_name(spark: SparkSession, source_dir: str) -> DataFrame:
    return _count_by(spark, source_dir, "intervention_name")


def trials_by_short_title(spark: SparkSession, source_dir: str) -> DataFrame:
    return _count_by(spark, source_dir, "study_short_title")


def trials_by_year(spark: SparkSession, source_dir: str, attr: str = "phases") -> DataFrame:
    """The flagship chart: trials per calendar year and phase inside the default date slice."""
    return reports.trials_by_year(sliced_view(spark, source_dir, attr), attr)


def trials_by_month(spark: SparkSession, source_dir: str, attr: str = "phases") -> DataFrame:
    return reports.trials_by_month(sliced_view(spark, source_dir, attr), attr)


def trials_by_selected_attribute(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.trials_by_attribute(sliced_view(spark, source_dir, *SELECTABLE_ATTRIBUTES), SELECTABLE_ATTRIBUTES)


def trials_by_year_all_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.trials_by_year_and_attribute(sliced_view(spark, source_dir, *SELECTABLE_ATTRIBUTES), SELECTABLE_ATTRIBUTES)


def cardinality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.cardinality_profile(trial_view(spark, source_dir, *SELECTABLE_ATTRIBUTES), SELECTABLE_ATTRIBUTES)


def distinct_start_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.distinct_dates(trial_view(spark, source_dir))


def title_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.title_rollup(trial_view(spark, source_dir, "study_short_title", "study_official_title"))


def organization_count_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.count_table(trial_view(spark, source_dir, "organization_full_name"), "organization_full_name", total=True)


def intervention_description_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.count_table(trial_view(spark, source_dir, "intervention_description"), "intervention_description")


def top_conditions(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return reports.top_k(trial_view(spark, source_dir, "condition_name"), "condition_name", k)


def distinct_short_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.distinct_values(star.build_dimension(staging(spark, source_dir), TRIAL_STAR.dimension("study")), "study_short_title")


def distinct_official_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.distinct_values(star.build_dimension(staging(spark, source_dir), TRIAL_STAR.dimension("study")), "study_official_title")


def distinct_organization_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.distinct_values(star.build_dimension(staging(spark, source_dir), TRIAL_STAR.dimension("organization")), "organization_full_name")


def organization_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    attributes = ("organization_full_name", "condition_name", "intervention_name")
    return reports.organization_profile(trial_view(spark, source_dir, *attributes))


def report_request_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return requests.request_counts(trial_view(spark, source_dir, *SELECTABLE_ATTRIBUTES), read_report_requests(spark, source_dir))


def report_request_year_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return requests.request_year_trends(trial_view(spark, source_dir, *SELECTABLE_ATTRIBUTES), read_report_requests(spark, source_dir))


def request_attribute_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main page's bar chart for every stored request: trials per value of its attribute in its date range."""
    return requests.request_breakdown(trial_view(spark, source_dir, *SELECTABLE_ATTRIBUTES), read_report_requests(spark, source_dir))


def report_request_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main page's distinct-count tiles for every stored request, under its selection and date range."""
    return requests.request_cardinality(trial_view(spark, source_dir, *SELECTABLE_ATTRIBUTES), read_report_requests(spark, source_dir))


def sponsor_activity_periods(spark: SparkSession, source_dir: str, longest_gap: int = 365) -> DataFrame:
    """When each sponsor was active: periods of trial starts, split where none started for over a year."""
    return reports.activity_periods(sliced_view(spark, source_dir, "organization_full_name"), longest_gap=longest_gap)


# -- audits -----------------------------------------------------------------------

def _star_parts(spark: SparkSession, source_dir: str):
    """Fact, dimensions and calendar over one staged table, so that the export is read and deduplicated once."""
    stg = keep(staging(spark, source_dir))
    dims = star.build_dimensions(stg)
    return star.build_fact(stg), dims, calendar(spark)


def audit_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    _, dims, cal = _star_parts(spark, source_dir)
    return audits.audit_unique_keys(dims, cal)


def audit_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    fact, dims, cal = _star_parts(spark, source_dir)
    return audits.audit_not_null(fact, dims, cal)


def audit_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    fact, dims, cal = _star_parts(spark, source_dir)
    return audits.audit_orphans(fact, dims, cal)


def hash_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.hash_key_collisions(staging(spark, source_dir))
