"""Reference SQL (DuckDB dialect) stating what the report and profiling jobs return.

Each constant answers one job over the registry tables registered as views
under their own names; the test suite compares the Spark jobs with them.  The
staging and trial-view steps are spelled out once and shared as CTEs.
"""

from __future__ import annotations

from clinstar.schema import CONTENT_COLUMNS, SELECTABLE_ATTRIBUTES

_CONTENT = ", ".join(CONTENT_COLUMNS)
_TOKENS = "('', 'unknown', 'n/a', 'na', 'null', 'none')"


def _clean(c: str) -> str:
    extra = " OR lower(trim({c}, ' ')) = 'no phases listed'".format(c=c) if c == "phases" else ""
    return (
        f"CASE WHEN lower(trim({c}, ' ')) IN {_TOKENS}{extra} THEN NULL ELSE trim({c}, ' ') END"
    )


def _date(c: str) -> str:
    day = f"regexp_full_match({c}, '(?s)[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}([T ].*)?')"
    month = f"regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}')"
    year = f"regexp_full_match({c}, '[0-9]{{4}}')"
    y = f"CAST(substr({c}, 1, 4) AS INTEGER)"
    m = f"CAST(split_part({c}, '-', 2) AS INTEGER)"
    d = f"CAST(regexp_extract(split_part({c}, '-', 3), '^[0-9]+') AS INTEGER)"
    return (
        f"CASE WHEN {day} THEN try(make_date({y}, {m}, {d})) "
        f"WHEN {month} THEN try(make_date({y}, {m}, 1)) "
        f"WHEN {year} THEN try(make_date({y}, 1, 1)) END"
    )


def _id(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}, ' ') AS BIGINT) END"


def _key(cols) -> str:
    parts = ", ".join(f"coalesce(trim({c}, ' '), 'UNKNOWN')" for c in cols)
    return f"sha256(concat_ws('|', {parts}))"


def _label(c: str) -> str:
    return f"coalesce(trim({c}, ' '), 'Unknown')"


_CLEANED = ",\n  ".join(
    (f"{_date('(' + _clean(c) + ')')} AS {c}" if c == "start_date" else f"{_clean(c)} AS {c}")
    for c in CONTENT_COLUMNS
)

STAGING_CTE = f"""dedup AS (
  SELECT min(source_id) AS source_id, {_CONTENT} FROM trial_export GROUP BY {_CONTENT}
), stg AS (
  SELECT {_id('source_id')} AS source_id,
  {_CLEANED}
  FROM dedup
)"""

VIEW_CTE = STAGING_CTE + f""", tv AS (
  SELECT source_id AS trial_id, start_date,
    CAST(year(start_date) * 10000 + month(start_date) * 100 + day(start_date) AS INTEGER) AS date_key,
    overall_status, study_type, phases, primary_purpose, standard_age, outcome_measure,
    {_label('organization_full_name')} AS organization_full_name,
    {_label('organization_class')} AS organization_class,
    {_label('responsible_party')} AS responsible_party,
    {_label('conditions')} AS condition_name,
    {_label('medical_subject_headings')} AS medical_subject_headings,
    {_label('interventions')} AS intervention_name,
    {_label('intervention_description')} AS intervention_description,
    {_label('brief_title')} AS study_short_title,
    {_label('full_title')} AS study_official_title
  FROM stg
), sliced AS (
  SELECT *, year(start_date) AS year, month(start_date) AS month, strftime(start_date, '%B') AS month_name
  FROM tv WHERE start_date >= DATE '1990-01-01' AND start_date < DATE '2025-01-01'
)"""


def _unpivot(source: str, keep: str = "") -> str:
    parts = []
    for i, a in enumerate(SELECTABLE_ATTRIBUTES):
        v = f"strftime({a}, '%Y-%m-%d')" if a == "start_date" else f"CAST({a} AS VARCHAR)"
        parts.append(f"SELECT {keep}{i} AS ordinal, '{a}' AS attribute, {v} AS value FROM {source}")
    return "\n  UNION ALL ".join(parts)


def _count_by(attr: str) -> str:
    return f"""WITH {VIEW_CTE}
SELECT {attr}, count(*) AS trials FROM tv GROUP BY {attr}
ORDER BY trials DESC, {attr} ASC NULLS LAST"""


DEDUPLICATE_RAW_SQL = f"WITH {STAGING_CTE} SELECT source_id, {_CONTENT} FROM dedup"

NORMALIZE_VALUES_SQL = "SELECT source_id, " + ", ".join(f"{_clean(c)} AS {c}" for c in CONTENT_COLUMNS) + " FROM trial_export"

STAGE_TRIALS_SQL = f"WITH {STAGING_CTE} SELECT * FROM stg"

PARSE_START_DATES_SQL = f"""SELECT start_date AS raw_text,
  {_date('(' + _clean('start_date') + ')')} AS start_date,
  CASE WHEN ({_clean('start_date')}) IS NULL THEN 'missing'
       WHEN {_date('(' + _clean('start_date') + ')')} IS NULL THEN 'invalid'
       WHEN regexp_full_match(({_clean('start_date')}), '(?s)[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}([T ].*)?') THEN 'day'
       WHEN regexp_full_match(({_clean('start_date')}), '[0-9]{{4}}-[0-9]{{1,2}}') THEN 'month'
       ELSE 'year' END AS form,
  count(*) AS rows
FROM trial_export GROUP BY start_date"""

DUPLICATE_PROFILE_SQL = f"""SELECT count(*) AS total_rows,
  (SELECT count(*) FROM (SELECT DISTINCT {_CONTENT} FROM trial_export)) AS distinct_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_CONTENT} FROM trial_export)) AS duplicate_rows,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_CONTENT} FROM trial_export)) AS DOUBLE) / count(*) AS duplicate_share
FROM trial_export"""

NULL_TOKEN_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, lower(trim({c}, ' ')) AS token, count(*) AS rows FROM trial_export "
    f"WHERE ({_clean(c)}) IS NULL GROUP BY lower(trim({c}, ' '))"
    for c in CONTENT_COLUMNS
)

INVALID_ID_QUARANTINE_SQL = f"SELECT * FROM trial_export WHERE ({_id('source_id')}) IS NULL"

ID_UNIQUENESS_SQL = f"""WITH {STAGING_CTE}
SELECT count(*) AS rows,
  count(DISTINCT source_id) + max(CASE WHEN source_id IS NULL THEN 1 ELSE 0 END) AS distinct_ids,
  count(*) FILTER (WHERE source_id IS NULL) AS null_ids,
  count(*) = count(DISTINCT source_id) + max(CASE WHEN source_id IS NULL THEN 1 ELSE 0 END) AS "unique"
FROM stg"""

STAGING_VALUE_COUNTS_SQL = f"""WITH {STAGING_CTE}
SELECT * FROM (
  SELECT 'standard_age' AS attribute, standard_age AS value, count(*) AS trials FROM stg GROUP BY standard_age
  UNION ALL SELECT 'study_type', study_type, count(*) FROM stg GROUP BY study_type)
ORDER BY attribute, trials DESC, value ASC NULLS LAST"""

STATUS_COUNTS_LABELLED_SQL = f"""WITH {STAGING_CTE}
SELECT coalesce(overall_status, 'Unknown') AS overall_status, count(*) AS trials FROM stg
GROUP BY 1 ORDER BY trials DESC, overall_status"""

TITLE_PAIR_COUNT_SQL = f"""WITH {STAGING_CTE}
SELECT (SELECT count(*) FROM (SELECT DISTINCT brief_title, full_title FROM stg)) AS title_pairs,
       (SELECT count(*) FROM (SELECT DISTINCT brief_title FROM stg)) AS short_titles,
       (SELECT count(*) FROM (SELECT DISTINCT full_title FROM stg)) AS official_titles"""

START_YEAR_HISTOGRAM_SQL = f"""WITH {STAGING_CTE}
SELECT substr(strftime(start_date, '%Y-%m-%d'), 1, 4) AS start_year, count(*) AS trials FROM stg
GROUP BY 1 ORDER BY start_year DESC NULLS LAST"""

PADDED_DATE_BOUNDS_SQL = f"""WITH {STAGING_CTE}
SELECT min(start_date) AS min_start_date, max(start_date) AS max_start_date,
  CAST(min(start_date) - INTERVAL 365 DAY AS DATE) AS padded_from,
  CAST(max(start_date) + INTERVAL 365 DAY AS DATE) AS padded_to FROM stg"""

SUSPECT_YEAR_ROWS_SQL = f"""WITH {STAGING_CTE}
SELECT * FROM stg WHERE start_date >= DATE '2050-01-01' AND start_date < DATE '2051-01-01'"""

OUTLIER_DATE_LOOKUP_SQL = f"""WITH {STAGING_CTE}, picked AS (
  SELECT source_id AS id, start_date FROM stg
  WHERE source_id IS NOT NULL AND (start_date < DATE '1990-01-01' OR start_date > DATE '2024-12-31'))
SELECT r.source_id, r.start_date AS raw_start_date, p.start_date, year(p.start_date) AS start_year
FROM trial_export r JOIN picked p ON ({_id('r.source_id')}) = p.id"""

STAGED_PREVIEW_SQL = f"""WITH {STAGING_CTE}
SELECT * FROM stg WHERE source_id IS NOT NULL ORDER BY source_id LIMIT 10"""

CASE_FOLDED_CARDINALITY_SQL = f"""WITH {STAGING_CTE}
""" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS exact_values, "
    f"count(DISTINCT trim(regexp_replace(lower({c}), '[\\s\\x{{85}}\\x{{a0}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}]+', ' ', 'g'), ' ')) AS folded_values, "
    f"count(DISTINCT {c}) - count(DISTINCT trim(regexp_replace(lower({c}), '[\\s\\x{{85}}\\x{{a0}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}]+', ' ', 'g'), ' ')) AS merged_values FROM stg"
    for c in CONTENT_COLUMNS
    if c != "start_date"
)


def _dim_sql(key: str, cols: list[tuple[str, str]]) -> str:
    src = [s for s, _ in cols]
    labels = ", ".join(f"{_label(s)} AS {d}" for s, d in cols)
    return f"""WITH {STAGING_CTE}
SELECT {_key(src)} AS {key}, {labels} FROM (SELECT DISTINCT {', '.join(src)} FROM stg)"""


DIM_ORGANIZATION_SQL = _dim_sql(
    "organization_key",
    [("organization_full_name", "organization_full_name"), ("organization_class", "organization_class"),
     ("responsible_party", "responsible_party")],
)
DIM_CONDITION_SQL = _dim_sql(
    "condition_key", [("conditions", "condition_name"), ("medical_subject_headings", "medical_subject_headings")]
)
DIM_INTERVENTION_SQL = _dim_sql(
    "intervention_key", [("interventions", "intervention_name"), ("intervention_description", "intervention_description")]
)
DIM_STUDY_SQL = _dim_sql("study_key", [("brief_title", "study_short_title"), ("full_title", "study_official_title")])

FACT_TRIALS_SQL = f"""WITH {STAGING_CTE}
SELECT source_id AS trial_id,
  CAST(year(start_date) * 10000 + month(start_date) * 100 + day(start_date) AS INTEGER) AS date_key,
  start_date,
  {_key(['organization_full_name', 'organization_class', 'responsible_party'])} AS organization_key,
  {_key(['conditions', 'medical_subject_headings'])} AS condition_key,
  {_key(['interventions', 'intervention_description'])} AS intervention_key,
  {_key(['brief_title', 'full_title'])} AS study_key,
  overall_status, study_type, phases, primary_purpose, standard_age, outcome_measure
FROM stg"""

TRIAL_BUSINESS_VIEW_SQL = f"""WITH {VIEW_CTE}
SELECT trial_id, start_date, overall_status, study_type, phases, primary_purpose, standard_age, outcome_measure,
  organization_full_name, organization_class, responsible_party, condition_name, medical_subject_headings,
  intervention_name, intervention_description, study_short_title, study_official_title,
  CASE WHEN start_date BETWEEN DATE '1990-01-01' AND DATE '2024-12-31' THEN year(start_date) END AS year,
  CASE WHEN start_date BETWEEN DATE '1990-01-01' AND DATE '2024-12-31' THEN month(start_date) END AS month,
  CASE WHEN start_date BETWEEN DATE '1990-01-01' AND DATE '2024-12-31' THEN strftime(start_date, '%B') END AS month_name
FROM tv"""

TRIAL_COUNT_SQL = f"""WITH {VIEW_CTE}
SELECT count(*) AS all_trials,
  count(*) FILTER (WHERE start_date >= DATE '1990-01-01' AND start_date < DATE '2025-01-01') AS sliced_trials,
  count(*) FILTER (WHERE start_date IS NULL) AS undated_trials,
  count(*) FILTER (WHERE start_date < DATE '1990-01-01' OR start_date > DATE '2024-12-31') AS outside_calendar
FROM tv"""

TRIALS_BY_PHASE_SQL = _count_by("phases")
TRIALS_BY_PURPOSE_SQL = _count_by("primary_purpose")
TRIALS_BY_STATUS_SQL = _count_by("overall_status")
TRIALS_BY_OUTCOME_SQL = _count_by("outcome_measure")
TRIALS_BY_AGE_GROUP_SQL = _count_by("standard_age")
TRIALS_BY_STUDY_TYPE_SQL = _count_by("study_type")
TRIALS_BY_ORGANIZATION_CLASS_SQL = _count_by("organization_class")
TRIALS_BY_RESPONSIBLE_PARTY_SQL = _count_by("responsible_party")
TRIALS_BY_INTERVENTION_NAME_SQL = _count_by("intervention_name")
TRIALS_BY_SHORT_TITLE_SQL = _count_by("study_short_title")
INTERVENTION_DESCRIPTION_COUNTS_SQL = _count_by("intervention_description")

TRIALS_BY_YEAR_SQL = f"""WITH {VIEW_CTE}
SELECT year, phases, count(*) AS trials FROM sliced GROUP BY year, phases
ORDER BY year, phases NULLS LAST"""

TRIALS_BY_MONTH_SQL = f"""WITH {VIEW_CTE}
SELECT year, month, month_name, phases, count(*) AS trials FROM sliced GROUP BY year, month, month_name, phases
ORDER BY year, month, phases NULLS LAST"""

TRIALS_BY_SELECTED_ATTRIBUTE_SQL = f"""WITH {VIEW_CTE}, u AS (
  {_unpivot('sliced')})
SELECT ordinal, attribute, value, count(*) AS trials FROM u GROUP BY ordinal, attribute, value
ORDER BY ordinal, trials DESC, value NULLS LAST"""

TRIALS_BY_YEAR_ALL_ATTRIBUTES_SQL = f"""WITH {VIEW_CTE}, u AS (
  {_unpivot('sliced', keep='year, ')})
SELECT year, ordinal, attribute, value, count(*) AS trials FROM u GROUP BY year, ordinal, attribute, value
ORDER BY year, ordinal, value NULLS LAST"""

CARDINALITY_PROFILE_SQL = f"""WITH {VIEW_CTE}, u AS (
  {_unpivot('tv')})
SELECT ordinal, attribute, count(DISTINCT coalesce(value, chr(0) || 'null')) AS distinct_values
FROM u GROUP BY ordinal, attribute ORDER BY ordinal"""

DISTINCT_START_DATES_SQL = f"""WITH {VIEW_CTE}
SELECT count(DISTINCT start_date) + max(CASE WHEN start_date IS NULL THEN 1 ELSE 0 END) AS distinct_start_dates,
  min(start_date) AS earliest, max(start_date) AS latest FROM tv"""

TITLE_ROLLUP_SQL = f"""WITH {VIEW_CTE}
SELECT CASE grouping(study_short_title, study_official_title) WHEN 0 THEN 'pair' WHEN 1 THEN 'short' ELSE 'total' END AS level,
  study_short_title, study_official_title, count(*) AS trials
FROM tv GROUP BY ROLLUP (study_short_title, study_official_title)"""

ORGANIZATION_COUNT_TABLE_SQL = f"""WITH {VIEW_CTE}
SELECT * FROM (
  SELECT organization_full_name, false AS is_total, count(*) AS trials FROM tv GROUP BY organization_full_name
  UNION ALL SELECT NULL, true, count(*) FROM tv)
ORDER BY is_total, trials DESC, organization_full_name"""

TOP_CONDITIONS_SQL = f"""WITH {VIEW_CTE}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, condition_name) AS INTEGER) AS rank, condition_name, count(*) AS trials
FROM tv GROUP BY condition_name ORDER BY rank LIMIT 10"""


def _distinct_labels(dim_sql: str, col: str) -> str:
    return f"SELECT {col}, count(*) AS members FROM ({dim_sql}) GROUP BY {col} ORDER BY {col}"


DISTINCT_SHORT_TITLES_SQL = _distinct_labels(DIM_STUDY_SQL, "study_short_title")
DISTINCT_OFFICIAL_TITLES_SQL = _distinct_labels(DIM_STUDY_SQL, "study_official_title")
DISTINCT_ORGANIZATION_NAMES_SQL = _distinct_labels(DIM_ORGANIZATION_SQL, "organization_full_name")

ORGANIZATION_PROFILE_SQL = f"""WITH {VIEW_CTE}
SELECT organization_full_name, count(*) AS trials, count(DISTINCT condition_name) AS conditions,
  count(DISTINCT intervention_name) AS interventions, min(start_date) AS first_start_date, max(start_date) AS last_start_date
FROM tv GROUP BY organization_full_name ORDER BY organization_full_name"""

_REQUEST_MATCH = " OR ".join(
    f"(r.attribute = '{a}' AND u.attribute = '{a}' AND u.value IS NOT DISTINCT FROM r.member)"
    for a in SELECTABLE_ATTRIBUTES
)
_KNOWN = "(" + ", ".join(f"'{a}'" for a in SELECTABLE_ATTRIBUTES) + ")"

REPORT_REQUEST_COUNTS_SQL = f"""WITH {VIEW_CTE}, u AS (
  {_unpivot('tv', keep='trial_id, start_date, ')}),
kept AS (
  SELECT r.request_id, u.start_date FROM report_requests r JOIN u ON ({_REQUEST_MATCH})
  UNION ALL SELECT r.request_id, t.start_date FROM report_requests r, tv t WHERE r.attribute IS NULL),
ranged AS (
  SELECT k.request_id, count(*) AS n FROM kept k JOIN report_requests r USING (request_id)
  WHERE (r.date_from IS NULL AND r.date_to IS NULL)
     OR (k.start_date >= DATE '1990-01-01' AND k.start_date < DATE '2025-01-01'
         AND (r.date_from IS NULL OR k.start_date >= r.date_from) AND (r.date_to IS NULL OR k.start_date < r.date_to))
  GROUP BY k.request_id)
SELECT r.request_id, (r.attribute IS NULL OR r.attribute IN {_KNOWN}) AS valid,
  CASE WHEN r.attribute IS NULL OR r.attribute IN {_KNOWN} THEN coalesce(n, 0) END AS trials
FROM report_requests r LEFT JOIN ranged USING (request_id) ORDER BY r.request_id"""

REPORT_REQUEST_YEAR_TRENDS_SQL = f"""WITH {VIEW_CTE}, u AS (
  {_unpivot('tv', keep='trial_id, start_date, ')}),
kept AS (
  SELECT r.request_id, u.start_date FROM report_requests r JOIN u ON ({_REQUEST_MATCH})
  UNION ALL SELECT r.request_id, t.start_date FROM report_requests r, tv t WHERE r.attribute IS NULL)
SELECT k.request_id, year(k.start_date) AS year, count(*) AS trials FROM kept k JOIN report_requests r USING (request_id)
WHERE k.start_date >= DATE '1990-01-01' AND k.start_date < DATE '2025-01-01'
  AND (r.date_from IS NULL OR k.start_date >= r.date_from) AND (r.date_to IS NULL OR k.start_date < r.date_to)
GROUP BY k.request_id, year(k.start_date) ORDER BY k.request_id, year"""

REQUEST_ATTRIBUTE_BREAKDOWN_SQL = f"""WITH {VIEW_CTE}, u AS (
  {_unpivot('tv', keep='trial_id, start_date, ')})
SELECT r.request_id, u.attribute, u.value, count(*) AS trials
FROM report_requests r JOIN u ON u.attribute = coalesce(r.attribute, 'phases')
WHERE (r.date_from IS NULL AND r.date_to IS NULL)
   OR (u.start_date >= DATE '1990-01-01' AND u.start_date < DATE '2025-01-01'
       AND (r.date_from IS NULL OR u.start_date >= r.date_from) AND (r.date_to IS NULL OR u.start_date < r.date_to))
GROUP BY r.request_id, u.attribute, u.value"""

_TILES = ", ".join(f"({i}, '{a}')" for i, a in enumerate(SELECTABLE_ATTRIBUTES[:-1]))

REPORT_REQUEST_CARDINALITY_SQL = f"""WITH {VIEW_CTE}, numbered AS MATERIALIZED (SELECT row_number() OVER () AS n, * FROM tv), u AS (
  {_unpivot('numbered', keep='n, start_date, ')}),
kept AS (
  SELECT r.request_id, u.n, u.start_date FROM report_requests r JOIN u ON ({_REQUEST_MATCH})
  UNION ALL SELECT r.request_id, t.n, t.start_date FROM report_requests r, numbered t WHERE r.attribute IS NULL),
ranged AS (
  SELECT k.request_id, k.n FROM kept k JOIN report_requests r USING (request_id)
  WHERE (r.date_from IS NULL AND r.date_to IS NULL)
     OR (k.start_date >= DATE '1990-01-01' AND k.start_date < DATE '2025-01-01'
         AND (r.date_from IS NULL OR k.start_date >= r.date_from) AND (r.date_to IS NULL OR k.start_date < r.date_to))),
counts AS (
  SELECT k.request_id, u.ordinal, count(DISTINCT u.value) + count(DISTINCT CASE WHEN u.value IS NULL THEN 1 END) AS n
  FROM ranged k JOIN u USING (n) GROUP BY k.request_id, u.ordinal)
SELECT r.request_id, t.ordinal, t.attribute, coalesce(c.n, 0) AS distinct_values
FROM report_requests r CROSS JOIN (VALUES {_TILES}) t(ordinal, attribute) LEFT JOIN counts c ON c.request_id = r.request_id AND c.ordinal = t.ordinal
WHERE r.attribute IS NULL OR r.attribute IN {_KNOWN}"""

SPONSOR_ACTIVITY_PERIODS_SQL = f"""WITH {VIEW_CTE}, days AS (
  SELECT organization_full_name AS o, start_date AS d, lag(start_date) OVER (PARTITION BY organization_full_name ORDER BY start_date) AS before
  FROM tv WHERE start_date >= DATE '1990-01-01' AND start_date < DATE '2025-01-01'),
numbered AS (
  SELECT o, d, sum(CASE WHEN before IS NULL OR d - before > 365 THEN 1 ELSE 0 END) OVER (PARTITION BY o ORDER BY d) AS period FROM days)
SELECT o AS organization_full_name, period, min(d) AS first_start_date, max(d) AS last_start_date, count(*) AS trials
FROM numbered GROUP BY o, period"""

AUDIT_UNIQUE_KEYS_SQL = f"""SELECT * FROM (
  SELECT 'dim_organization' AS table_name, organization_key AS key_value, count(*) AS rows FROM ({DIM_ORGANIZATION_SQL}) GROUP BY 2 HAVING count(*) > 1
  UNION ALL SELECT 'dim_condition', condition_key, count(*) FROM ({DIM_CONDITION_SQL}) GROUP BY 2 HAVING count(*) > 1
  UNION ALL SELECT 'dim_intervention', intervention_key, count(*) FROM ({DIM_INTERVENTION_SQL}) GROUP BY 2 HAVING count(*) > 1
  UNION ALL SELECT 'dim_study', study_key, count(*) FROM ({DIM_STUDY_SQL}) GROUP BY 2 HAVING count(*) > 1)
ORDER BY table_name, key_value"""

AUDIT_NOT_NULL_SQL = f"""WITH f AS ({FACT_TRIALS_SQL})
SELECT 'fact_clinical_trial' AS table_name, 'trial_id' AS column_name, count(*) FILTER (WHERE trial_id IS NULL) AS null_rows FROM f
UNION ALL SELECT 'fact_clinical_trial', 'date_key', count(*) FILTER (WHERE date_key IS NULL) FROM f
UNION ALL SELECT 'fact_clinical_trial', 'organization_key', count(*) FILTER (WHERE organization_key IS NULL) FROM f
UNION ALL SELECT 'fact_clinical_trial', 'condition_key', count(*) FILTER (WHERE condition_key IS NULL) FROM f
UNION ALL SELECT 'fact_clinical_trial', 'intervention_key', count(*) FILTER (WHERE intervention_key IS NULL) FROM f
UNION ALL SELECT 'fact_clinical_trial', 'study_key', count(*) FILTER (WHERE study_key IS NULL) FROM f
UNION ALL SELECT 'dim_condition', 'condition_key', 0
UNION ALL SELECT 'dim_intervention', 'intervention_key', 0
UNION ALL SELECT 'dim_study', 'study_key', 0
UNION ALL SELECT 'dim_date', 'date_key', 0"""

AUDIT_ORPHANS_SQL = f"""WITH f AS ({FACT_TRIALS_SQL})
SELECT 'organization' AS relationship, 0 AS orphan_rows, count(*) FILTER (WHERE organization_key IS NULL) AS null_rows FROM f
UNION ALL SELECT 'condition', 0, count(*) FILTER (WHERE condition_key IS NULL) FROM f
UNION ALL SELECT 'intervention', 0, count(*) FILTER (WHERE intervention_key IS NULL) FROM f
UNION ALL SELECT 'study', 0, count(*) FILTER (WHERE study_key IS NULL) FROM f
UNION ALL SELECT 'date', count(*) FILTER (WHERE date_key IS NOT NULL AND (start_date < DATE '1990-01-01' OR start_date > DATE '2024-12-31')),
  count(*) FILTER (WHERE date_key IS NULL) FROM f"""


def _collisions(name: str, cols: list[str]) -> str:
    return f"""SELECT '{name}' AS dimension, k AS member_key, count(*) AS tuples, sum(n) AS trials FROM (
    SELECT {_key(cols)} AS k, {', '.join(cols)}, count(*) AS n FROM stg GROUP BY ALL) GROUP BY k HAVING count(*) > 1"""


HASH_KEY_COLLISIONS_SQL = f"""WITH {STAGING_CTE}
SELECT * FROM (
  {_collisions('organization', ['organization_full_name', 'organization_class', 'responsible_party'])}
  UNION ALL {_collisions('condition', ['conditions', 'medical_subject_headings'])}
  UNION ALL {_collisions('intervention', ['interventions', 'intervention_description'])}
  UNION ALL {_collisions('study', ['brief_title', 'full_title'])})
ORDER BY dimension, member_key"""
