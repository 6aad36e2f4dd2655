"""Each report, profiling and star job matches its reference SQL over the sf0.01 tables."""

from __future__ import annotations

import pytest

from clinstar.plans import loads
from clinstar.plans import reports as jobs
from clinstar.plans import reports_sql as sql
from tests.oracle import duckdb_rows, same_rows, spark_rows

CASES = [
    "deduplicate_raw", "normalize_values", "parse_start_dates", "duplicate_profile", "null_token_profile",
    "id_uniqueness", "staging_value_counts", "status_counts_labelled", "title_pair_count",
    "start_year_histogram", "padded_date_bounds", "suspect_year_rows", "outlier_date_lookup", "staged_preview",
    "case_folded_cardinality", "dim_organization", "dim_condition", "dim_intervention", "dim_study",
    "fact_trials", "trial_business_view", "trial_count", "trials_by_phase", "trials_by_purpose",
    "trials_by_status", "trials_by_outcome", "trials_by_age_group", "trials_by_study_type",
    "trials_by_organization_class", "trials_by_responsible_party", "trials_by_intervention_name",
    "trials_by_short_title", "trials_by_year", "trials_by_month", "trials_by_selected_attribute",
    "trials_by_year_all_attributes", "cardinality_profile", "distinct_start_dates", "title_rollup",
    "organization_count_table", "intervention_description_counts", "top_conditions", "distinct_short_titles",
    "distinct_official_titles", "distinct_organization_names", "organization_profile",
    "report_request_counts", "report_request_year_trends", "request_attribute_breakdown", "report_request_cardinality",
    "sponsor_activity_periods", "audit_unique_keys", "audit_not_null",
    "audit_orphans", "hash_key_collisions",
]
STORED = {"dim_organization", "dim_condition", "dim_intervention", "dim_study", "fact_trials"}


@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, sf_dir, name):
    df = getattr(loads if name in STORED else jobs, name)(spark, sf_dir)
    expected = duckdb_rows(getattr(sql, name.upper() + "_SQL"), sf_dir)
    ok, why = same_rows(spark_rows(df), expected)
    assert ok, why
