"""SQL over case documents.

:func:`query` registers a documents DataFrame as the view ``target_table``
and runs the caller's SQL text unchanged (trusted input: DDL runs too).
The view has one row per document with ``serviceHeader`` and ``data`` as
nested records, plus the document key ``file_id, doc_index``, ``landed_at``
and the derived ``case_reference`` and ``version_ts``.

The queries below are written as SQL a user of the job would send: they
exercise predicates, generators, joins, subqueries, aggregation, grouping
sets, windows, sorting, set operations and scalar functions over nested
documents.  Joins between two unnestings of one document are evaluated
inside the document row (``filter`` over the other array), which needs no
shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docflat.functions import sqltext as S
from docflat.plans.corpus import case_documents, table
from docflat.sources.landing import DOCUMENTS_REFERENCE_SQL

VIEW = "target_table"

# The documented query: explode the risks of every document, select eight fields.
RISKS_SQL = (
    "select r.caseReferenceNumber, r.category, r.id, r.lastUpdateTimeStamp, r.lastUpdateUser, "
    "r.result, r.ruleId, r.score from (select explode(data.risks) as r from target_table) t"
)


def query(docs: DataFrame, sql: str, view: str = VIEW) -> DataFrame:
    """Register ``docs`` under ``view`` and run ``sql`` against it."""
    docs.createOrReplaceTempView(view)
    return docs.sparkSession.sql(sql)


def _run(spark: SparkSession, tables_dir: str, sql: str, fields=None) -> DataFrame:
    return query(case_documents(spark, tables_dir, fields), sql)


def sql_over_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documented risks query through the SQL entry."""
    return _run(spark, tables_dir, RISKS_SQL)


FILTER_SQL = f"""
SELECT file_id, doc_index, r.id AS risk_id, r.category,
       {S.norm('r.result')} AS result_norm,
       {S.score_value('r.score')} AS score_value,
       CASE WHEN {S.score_value('r.score')} >= 50 THEN 'score' ELSE 'no_rule' END AS flagged_by
FROM target_table LATERAL VIEW explode(data.risks) t AS r
WHERE {S.norm('r.result')} IN ('HIGH', 'REFER')
  AND ({S.score_value('r.score')} >= 50 OR {S.blank('r.ruleId')})
"""


def sql_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High or referred risks with a score of at least 50 or no rule, flagged by the condition that hit."""
    return _run(spark, tables_dir, FILTER_SQL, ["data.risks"])


LATERAL_VIEW_SQL = """
SELECT file_id, doc_index, pos, r.id AS risk_id, r.category
FROM target_table LATERAL VIEW OUTER posexplode(data.risks) t AS pos, r
"""


def sql_lateral_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every risk with its array position; documents without risks give one row of nulls."""
    return _run(spark, tables_dir, LATERAL_VIEW_SQL, ["data.risks"])


JOIN_EQUI_SQL = """
SELECT file_id, doc_index, e.eventID AS event_id, d.id AS detail_id, d.partyId AS party_id,
       e.eventType AS event_type, m.fullName AS full_name
FROM target_table
LATERAL VIEW explode(data.reviewCase.reviewEvents) te AS e
LATERAL VIEW explode(e.details) td AS d
LATERAL VIEW OUTER explode(filter(data.kyc.individuals, i -> i.id = d.partyId)) tm AS m
"""


def sql_join_equi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review-event details left-joined to the individual of the same document they name."""
    return _run(spark, tables_dir, JOIN_EQUI_SQL,
                ["data.reviewCase.reviewEvents", "data.kyc.individuals.id", "data.kyc.individuals.fullName"])


SEMI_ANTI_SQL = f"""
SELECT file_id, doc_index, i.id AS individual_id,
       coalesce(size(i.exceptions) > 0, false) AS has_exceptions,
       int(coalesce(size(filter(i.exceptions, x -> {S.norm('x.code')} = 'PEP_MATCH')), 0)) AS n_pep
FROM target_table LATERAL VIEW explode(data.kyc.individuals) t AS i
"""


def sql_join_semi_anti(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Individuals split by whether they have any exception, with their PEP-match count."""
    return _run(spark, tables_dir, SEMI_ANTI_SQL,
                ["data.kyc.individuals.id", "data.kyc.individuals.exceptions.code"])


JOIN_THETA_SQL = f"""
SELECT /*+ BROADCAST(k) */ r.file_id, r.doc_index, r.risk_id, k.rule_id, k.weight, k.active
FROM (
  SELECT file_id, doc_index, x.id AS risk_id, {S.norm('x.ruleId')} AS rule_key,
         {S.parse_time('x.lastUpdateTimeStamp')} AS updated_ts
  FROM target_table LATERAL VIEW explode(data.risks) t AS x
) r
JOIN risk_rules k ON r.rule_key = k.rule_id AND r.updated_ts >= k.effective_from
"""


def sql_join_theta(spark: SparkSession, tables_dir: str, max_catalog_rows: int = 100_000) -> DataFrame:
    """Risks matched to catalog rules by normalised id, where the rule was in effect at the update.

    The catalog is broadcast after its row count is checked against
    ``max_catalog_rows``; a larger catalog falls back to a shuffled join.
    """
    rules = table(spark, tables_dir, "risk_rules")
    sql = JOIN_THETA_SQL
    if rules.count() > max_catalog_rows:
        sql = sql.replace("/*+ BROADCAST(k) */ ", "")
    rules.createOrReplaceTempView("risk_rules")
    return _run(spark, tables_dir, sql, ["data.risks"])


SUBQUERY_SQL = f"""
WITH d AS (
  SELECT file_id, doc_index, case_reference, int(coalesce(size(data.risks), 0)) AS n_risks, data
  FROM target_table
)
SELECT file_id, doc_index, case_reference, n_risks
FROM d
WHERE n_risks > (SELECT avg(n_risks) FROM d)
  AND exists(
        flatten(filter(transform(data.kyc.individuals, i -> i.exceptions), a -> a IS NOT NULL)),
        x -> {S.norm('x.code')} = 'PEP_MATCH')
"""


def sql_subquery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with more risks than average that also hold a PEP-match exception."""
    return _run(spark, tables_dir, SUBQUERY_SQL, ["data.risks.id", "data.kyc.individuals.exceptions.code"])


AGGREGATE_SQL = f"""
SELECT r.category,
       count(*) AS n_risks,
       count_if({S.norm('r.result')} = 'HIGH') AS n_high,
       count({S.score_value('r.score')}) AS n_scored,
       try_divide(double(sum({S.score_value('r.score')})), count({S.score_value('r.score')})) AS avg_score,
       max({S.score_value('r.score')}) AS max_score
FROM target_table LATERAL VIEW explode(data.risks) t AS r
GROUP BY r.category
"""


def sql_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per risk category: count, high count, scored count, average and top score."""
    return _run(spark, tables_dir, AGGREGATE_SQL, ["data.risks"])


DISTINCT_SQL = """
WITH docs AS (
  SELECT data.reviewCase.portfolioCode AS pc, case_reference, data.kyc.individuals AS inds
  FROM target_table
),
per_doc AS (
  SELECT pc, count(*) AS documents, count(DISTINCT case_reference) AS cases FROM docs GROUP BY pc
),
per_ind AS (
  SELECT pc, count(DISTINCT i.id) AS individuals,
         count(DISTINCT CASE WHEN size(i.exceptions) > 0 THEN i.id END) AS excepted
  FROM docs LATERAL VIEW explode(inds) t AS i
  GROUP BY pc
)
SELECT d.pc AS portfolio_code, d.documents, d.cases,
       coalesce(i.individuals, 0) AS individuals, coalesce(i.excepted, 0) AS excepted
FROM per_doc d LEFT JOIN per_ind i ON d.pc <=> i.pc
"""


def sql_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per portfolio: documents, distinct cases, distinct individuals and distinct excepted individuals."""
    return _run(spark, tables_dir, DISTINCT_SQL,
                ["data.reviewCase.portfolioCode", "data.kyc.individuals.id", "data.kyc.individuals.exceptions.id"])


GROUPING_SETS_SQL = """
SELECT int(grouping(division) + grouping(category)) AS level, division, category, count(*) AS n_risks
FROM (
  SELECT data.reviewCase.division AS division, r.category AS category
  FROM target_table LATERAL VIEW explode(data.risks) t AS r
)
GROUP BY GROUPING SETS ((division, category), (division), ())
"""


def sql_grouping_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk counts by division and category, with division subtotals and a grand total."""
    return _run(spark, tables_dir, GROUPING_SETS_SQL, ["data.reviewCase.division", "data.risks.category"])


# Reference form of sql_window as a plain SQL window; partitioning by case puts a whole case in one task.
VERSION_WINDOW_SQL = """
SELECT case_reference, file_id, doc_index,
       int(row_number() OVER w) AS version_no,
       data.reviewCase.caseStatus AS case_status,
       lag(data.reviewCase.caseStatus) OVER w AS prev_status,
       timestampdiff(MICROSECOND, lag(version_ts) OVER w, version_ts) / 3.6E9 AS hours_since_prev,
       int(count(*) OVER (PARTITION BY case_reference)) AS n_in_case
FROM target_table
WHERE case_reference IS NOT NULL
WINDOW w AS (PARTITION BY case_reference ORDER BY version_ts ASC NULLS FIRST, landed_at, file_id, doc_index)
"""


def sql_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each case's versions numbered in version order with the previous status and hours since it.

    Numbering runs through :func:`docflat.operators.ordering.ordered_within`,
    which splits a case with very many versions over many tasks; the result
    equals :data:`VERSION_WINDOW_SQL`.
    """
    from pyspark.sql import functions as F

    from docflat.operators.ordering import ordered_within
    from docflat.operators.versions import VERSION_KEY

    docs = case_documents(spark, tables_dir, ["data.reviewCase.caseStatus"]).where("case_reference IS NOT NULL")
    rows = docs.select("case_reference", *VERSION_KEY, F.col("data.reviewCase.caseStatus").alias("case_status"))
    ranked = ordered_within(rows, "case_reference", list(VERSION_KEY), lag=["case_status", "version_ts"])
    hours = F.timestamp_diff("MICROSECOND", F.col("prev_version_ts"), F.col("version_ts")) / F.lit(3.6e9)
    return ranked.select("case_reference", "file_id", "doc_index", F.col("position").alias("version_no"),
                         "case_status", F.col("prev_case_status").alias("prev_status"),
                         hours.cast("double").alias("hours_since_prev"), F.col("group_size").alias("n_in_case"))


SORT_LIMIT_SQL = f"""
SELECT int(row_number() OVER (ORDER BY score_value DESC, risk_id ASC NULLS LAST, file_id, doc_index, pos)) AS rank,
       file_id, doc_index, risk_id, score_value
FROM (
  SELECT file_id, doc_index, pos, r.id AS risk_id, {S.score_value('r.score')} AS score_value
  FROM target_table LATERAL VIEW posexplode(data.risks) t AS pos, r
  WHERE {S.score_value('r.score')} IS NOT NULL
  ORDER BY score_value DESC, risk_id ASC NULLS LAST, file_id, doc_index, pos
  LIMIT 100
)
"""


def sql_sort_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 highest-scored risks in a total, repeatable order."""
    return _run(spark, tables_dir, SORT_LIMIT_SQL, ["data.risks.id", "data.risks.score"])


SET_OPS_SQL = f"""
WITH a AS (
  SELECT case_reference AS c FROM target_table
  WHERE case_reference IS NOT NULL AND exists(data.risks, r -> {S.norm('r.result')} = 'HIGH')
),
e AS (
  SELECT case_reference AS c FROM target_table
  WHERE case_reference IS NOT NULL AND exists(data.kyc.individuals, i -> size(i.exceptions) > 0)
),
in_both AS (SELECT c FROM a INTERSECT SELECT c FROM e),
risk_only AS (SELECT c FROM a EXCEPT SELECT c FROM e),
exception_only AS (SELECT c FROM e EXCEPT SELECT c FROM a)
SELECT c AS case_reference, true AS in_both, false AS only_risk, false AS only_exception FROM in_both
UNION ALL SELECT c, false, true, false FROM risk_only
UNION ALL SELECT c, false, false, true FROM exception_only
"""


def sql_set_ops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases with a high risk, an individual exception, or both."""
    return _run(spark, tables_dir, SET_OPS_SQL, ["data.risks.result", "data.kyc.individuals.exceptions.id"])


STRING_FNS_SQL = f"""
SELECT file_id, doc_index, i.id AS individual_id,
       upper(regexp_replace({S.strip('i.fullName')}, '\\\\s+', ' ')) AS name_norm,
       CASE WHEN instr(i.email, '@') > 0 THEN lower({S.strip("substring_index(i.email, '@', -1)")}) END
         AS email_domain,
       upper(substring_index({S.strip('get(i.presentPreviousAddresses, 0).postCode')}, ' ', 1)) AS post_area,
       concat_ws('', upper(left({S.strip('i.firstName')}, 1)), upper(left({S.strip('i.surname')}, 1)))
         AS initials
FROM target_table LATERAL VIEW explode(data.kyc.individuals) t AS i
"""


def sql_string_fns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Individuals' names, e-mail domains, postcode areas and initials normalised for matching."""
    return _run(spark, tables_dir, STRING_FNS_SQL,
                ["data.kyc.individuals.id", "data.kyc.individuals.fullName", "data.kyc.individuals.email",
                 "data.kyc.individuals.firstName", "data.kyc.individuals.surname",
                 "data.kyc.individuals.presentPreviousAddresses.postCode"])


DATE_FNS_SQL = f"""
SELECT file_id, doc_index, submit_ts, update_ts,
       datediff(date(update_ts), date(submit_ts)) AS days_open,
       trunc(date(submit_ts), 'MM') AS submit_month,
       int(coalesce(size(filter(data.kyc.individuals,
             i -> i.birthDate IS NOT NULL AND ({S.parse_date('i.birthDate')}) IS NULL)), 0)) AS birth_dates_bad
FROM (
  SELECT file_id, doc_index, data,
         {S.parse_time('data.reviewCase.caseSubmitDate')} AS submit_ts,
         {S.parse_time('data.reviewCase.lastUpdateTimeStamp')} AS update_ts
  FROM target_table
)
"""


def sql_date_fns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's submit and update times parsed, days open, submit month and bad birth dates."""
    return _run(spark, tables_dir, DATE_FNS_SQL,
                ["data.reviewCase.caseSubmitDate", "data.kyc.individuals.birthDate"])


MATH_CAST_SQL = f"""
SELECT file_id, doc_index, r.id AS risk_id, r.score AS score_text,
       {S.score_value('r.score')} AS score_value,
       {S.score_value('r.score')} IS NOT NULL AS is_numeric,
       int(floor({S.score_value('r.score')} / 10) * 10) AS score_band
FROM target_table LATERAL VIEW explode(data.risks) t AS r
"""


def sql_math_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk scores held as text turned into numbers safely, banded, codes marked."""
    return _run(spark, tables_dir, MATH_CAST_SQL, ["data.risks.id", "data.risks.score"])


ARRAY_MAP_SQL = """
SELECT file_id, doc_index, i.id AS individual_id,
       size(i.positions) AS n_positions,
       exists(i.positions, x -> coalesce(x = 'DIRECTOR', false)) AS is_director,
       array_sort(i.positions) AS positions_sorted,
       get(i.positions, 0) AS first_position,
       map_from_entries(transform(array_distinct(filter(i.positions, x -> x IS NOT NULL)),
                                  x -> struct(x, size(filter(i.positions, y -> y = x))))) AS position_counts
FROM target_table LATERAL VIEW explode(data.kyc.individuals) t AS i
"""


def sql_array_map_fns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Individuals' position lists inspected without unnesting: size, membership, sorted, first, counts."""
    df = _run(spark, tables_dir, ARRAY_MAP_SQL, ["data.kyc.individuals.id", "data.kyc.individuals.positions"])
    return df.withColumn("n_positions", df["n_positions"].cast("int"))


# Reference SQL (DuckDB, over ``case_files``) for sql_lateral_view: risks with their positions, riskless documents as one row.
LATERAL_VIEW_REFERENCE_SQL = DOCUMENTS_REFERENCE_SQL + r"""
SELECT file_id, doc_index, CAST(k AS INTEGER) AS pos, CAST(json_extract(doc, '$.data.risks[' || k || '].id') AS BIGINT) AS risk_id,
       json_extract_string(doc, '$.data.risks[' || k || '].category') AS category
FROM (SELECT file_id, doc_index, doc, unnest(generate_series(0, CAST(json_array_length(doc, '$.data.risks') AS BIGINT) - 1)) AS k
      FROM docs WHERE json_type(doc, '$.data.risks') = 'ARRAY' AND json_array_length(doc, '$.data.risks') > 0)
UNION ALL
SELECT file_id, doc_index, NULL, NULL, NULL FROM docs
WHERE json_type(doc, '$.data.risks') IS DISTINCT FROM 'ARRAY' OR json_array_length(doc, '$.data.risks') = 0
"""


# Reference SQL (DuckDB, over ``case_files``) for sql_grouping_sets: risk counts by division and category with subtotals.
GROUPING_SETS_REFERENCE_SQL = DOCUMENTS_REFERENCE_SQL + r"""
, r AS (SELECT json_extract_string(doc, '$.data.reviewCase.division') AS division,
              json_extract_string(unnest(json_extract(doc, '$.data.risks[*]')), '$.category') AS category
        FROM docs WHERE json_type(doc, '$.data.risks') = 'ARRAY')
SELECT CAST(grouping(division) + grouping(category) AS INTEGER) AS level, division, category, count(*) AS n_risks
FROM r GROUP BY GROUPING SETS ((division, category), (division), ())
"""


# Reference SQL (DuckDB, over ``case_files``) for sql_aggregate: per-category risk counts and score statistics.
AGGREGATE_REFERENCE_SQL = DOCUMENTS_REFERENCE_SQL + r""", risk AS (
  SELECT file_id, doc_index, doc, unnest(json_extract(doc, '$.data.risks[*]')) AS r
  FROM docs WHERE json_type(doc, '$.data.risks') = 'ARRAY')

SELECT json_extract_string(r, '$.category') AS category, count(*) AS n_risks,
       count(*) FILTER (WHERE upper(regexp_replace(json_extract_string(r, '$.result'), '^\s+|\s+$', '', 'g')) = 'HIGH') AS n_high,
       count(CASE WHEN regexp_matches(regexp_replace(json_extract_string(r, '$.score'), '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_replace(json_extract_string(r, '$.score'), '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) END) AS n_scored,
       CAST(sum(CASE WHEN regexp_matches(regexp_replace(json_extract_string(r, '$.score'), '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_replace(json_extract_string(r, '$.score'), '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) END) AS DOUBLE) / count(CASE WHEN regexp_matches(regexp_replace(json_extract_string(r, '$.score'), '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_replace(json_extract_string(r, '$.score'), '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) END) AS avg_score,
       max(CASE WHEN regexp_matches(regexp_replace(json_extract_string(r, '$.score'), '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_replace(json_extract_string(r, '$.score'), '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) END) AS max_score
FROM risk GROUP BY 1
"""


# Reference SQL (DuckDB, over ``case_files``) for sql_math_cast: risk scores read as numbers and banded.
MATH_CAST_REFERENCE_SQL = DOCUMENTS_REFERENCE_SQL + r""", risk AS (
  SELECT file_id, doc_index, doc, unnest(json_extract(doc, '$.data.risks[*]')) AS r
  FROM docs WHERE json_type(doc, '$.data.risks') = 'ARRAY')

SELECT file_id, doc_index, CAST(json_extract(r, '$.id') AS BIGINT) AS risk_id, json_extract_string(r, '$.score') AS score_text,
       CASE WHEN regexp_matches(regexp_replace(json_extract_string(r, '$.score'), '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_replace(json_extract_string(r, '$.score'), '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) END AS score_value,
       CASE WHEN regexp_matches(regexp_replace(json_extract_string(r, '$.score'), '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_replace(json_extract_string(r, '$.score'), '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) END IS NOT NULL AS is_numeric,
       CAST(10 * floor(CASE WHEN regexp_matches(regexp_replace(json_extract_string(r, '$.score'), '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_replace(json_extract_string(r, '$.score'), '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) END / 10) AS INTEGER) AS score_band
FROM risk
"""


# Reference SQL (DuckDB, over ``case_files``) for sql_join_semi_anti: individuals with their exception flag and PEP-match count.
SEMI_ANTI_REFERENCE_SQL = DOCUMENTS_REFERENCE_SQL + r""", ind AS (
  SELECT file_id, doc_index, unnest(json_extract(doc, '$.data.kyc.individuals[*]')) AS i
  FROM docs WHERE json_type(doc, '$.data.kyc.individuals') = 'ARRAY')

SELECT file_id, doc_index, CAST(json_extract(i, '$.id') AS BIGINT) AS individual_id,
       coalesce(json_type(i, '$.exceptions') = 'ARRAY' AND json_array_length(i, '$.exceptions') > 0, false) AS has_exceptions,
       CAST(coalesce(len(list_filter(json_extract_string(i, '$.exceptions[*].code'),
            lambda c: upper(regexp_replace(c, '^\s+|\s+$', '', 'g')) = 'PEP_MATCH')), 0) AS INTEGER) AS n_pep
FROM ind
"""


# Reference SQL (DuckDB, over ``case_files``) for sql_filter: high or referred risks with a high score or no rule.
FILTER_REFERENCE_SQL = DOCUMENTS_REFERENCE_SQL + r""", risk AS (
  SELECT file_id, doc_index, doc, unnest(json_extract(doc, '$.data.risks[*]')) AS r
  FROM docs WHERE json_type(doc, '$.data.risks') = 'ARRAY')

, s AS (SELECT file_id, doc_index, r, CASE WHEN regexp_matches(regexp_replace(json_extract_string(r, '$.score'), '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_replace(json_extract_string(r, '$.score'), '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) END AS sv, upper(regexp_replace(json_extract_string(r, '$.result'), '^\s+|\s+$', '', 'g')) AS res FROM risk)
SELECT file_id, doc_index, CAST(json_extract(r, '$.id') AS BIGINT) AS risk_id, json_extract_string(r, '$.category') AS category,
       res AS result_norm, sv AS score_value, CASE WHEN sv >= 50 THEN 'score' ELSE 'no_rule' END AS flagged_by
FROM s
WHERE res IN ('HIGH', 'REFER')
  AND (sv >= 50 OR json_extract_string(r, '$.ruleId') IS NULL
       OR regexp_replace(json_extract_string(r, '$.ruleId'), '^\s+|\s+$', '', 'g') = '')
"""


# Reference SQL (DuckDB, over ``case_files``) for sql_subquery: documents with more risks than average and a PEP match.
SUBQUERY_REFERENCE_SQL = DOCUMENTS_REFERENCE_SQL + r"""
, d AS (SELECT file_id, doc_index, doc, coalesce(list_filter(json_extract_string(doc, '$.data.risks[*].caseReferenceNumber'), lambda x: x IS NOT NULL)[1], list_filter(json_extract_string(doc, '$.data.kyc.individuals[*].caseReferenceNumber'), lambda x: x IS NOT NULL)[1]) AS case_reference,
               CAST(CASE WHEN json_type(doc, '$.data.risks') = 'ARRAY' THEN json_array_length(doc, '$.data.risks') ELSE 0 END AS INTEGER) AS n_risks
        FROM docs)
SELECT file_id, doc_index, case_reference, n_risks FROM d
WHERE n_risks > (SELECT avg(n_risks) FROM d)
  AND len(list_filter(json_extract_string(doc, '$.data.kyc.individuals[*].exceptions[*].code'),
                      lambda c: upper(regexp_replace(c, '^\s+|\s+$', '', 'g')) = 'PEP_MATCH')) > 0
"""


# Reference SQL (DuckDB, over ``case_files``) for sql_set_ops: cases with a high risk, an individual exception or both.
SET_OPS_REFERENCE_SQL = DOCUMENTS_REFERENCE_SQL + r"""
, d AS (SELECT doc, coalesce(list_filter(json_extract_string(doc, '$.data.risks[*].caseReferenceNumber'), lambda x: x IS NOT NULL)[1], list_filter(json_extract_string(doc, '$.data.kyc.individuals[*].caseReferenceNumber'), lambda x: x IS NOT NULL)[1]) AS c FROM docs),
a AS (SELECT c FROM d WHERE c IS NOT NULL AND len(list_filter(json_extract_string(doc, '$.data.risks[*].result'),
                 lambda x: upper(regexp_replace(x, '^\s+|\s+$', '', 'g')) = 'HIGH')) > 0),
e AS (SELECT c FROM d WHERE c IS NOT NULL
        AND len(json_extract(doc, '$.data.kyc.individuals[*].exceptions[*]')) > 0)
SELECT c AS case_reference, true AS in_both, false AS only_risk, false AS only_exception FROM (SELECT c FROM a INTERSECT SELECT c FROM e)
UNION ALL SELECT c, false, true, false FROM (SELECT c FROM a EXCEPT SELECT c FROM e)
UNION ALL SELECT c, false, false, true FROM (SELECT c FROM e EXCEPT SELECT c FROM a)
"""


# Reference SQL (DuckDB, over ``case_files``) for sql_distinct: per-portfolio document, case and individual counts.
DISTINCT_REFERENCE_SQL = DOCUMENTS_REFERENCE_SQL + r"""
, d AS (SELECT doc, json_extract_string(doc, '$.data.reviewCase.portfolioCode') AS pc, coalesce(list_filter(json_extract_string(doc, '$.data.risks[*].caseReferenceNumber'), lambda x: x IS NOT NULL)[1], list_filter(json_extract_string(doc, '$.data.kyc.individuals[*].caseReferenceNumber'), lambda x: x IS NOT NULL)[1]) AS c FROM docs),
per_doc AS (SELECT pc, count(*) AS documents, count(DISTINCT c) AS cases FROM d GROUP BY pc),
ind AS (SELECT pc, unnest(json_extract(doc, '$.data.kyc.individuals[*]')) AS i FROM d
        WHERE json_type(doc, '$.data.kyc.individuals') = 'ARRAY'),
per_ind AS (SELECT pc, count(DISTINCT CAST(json_extract(i, '$.id') AS BIGINT)) AS individuals,
                   count(DISTINCT CASE WHEN json_type(i, '$.exceptions') = 'ARRAY' AND json_array_length(i, '$.exceptions') > 0
                                       THEN CAST(json_extract(i, '$.id') AS BIGINT) END) AS excepted
            FROM ind GROUP BY pc)
SELECT p.pc AS portfolio_code, p.documents, p.cases, coalesce(i.individuals, 0) AS individuals, coalesce(i.excepted, 0) AS excepted
FROM per_doc p LEFT JOIN per_ind i ON p.pc IS NOT DISTINCT FROM i.pc
"""


# Reference SQL (DuckDB, over ``case_files``) for sql_join_equi: details left-joined to the individual of the same document.
JOIN_EQUI_REFERENCE_SQL = DOCUMENTS_REFERENCE_SQL + r""", ev AS (
  SELECT file_id, doc_index, doc, unnest(json_extract(doc, '$.data.reviewCase.reviewEvents[*]')) AS e
  FROM docs WHERE json_type(doc, '$.data.reviewCase.reviewEvents') = 'ARRAY')

, det AS (SELECT file_id, doc_index, doc, e, unnest(json_extract(e, '$.details[*]')) AS d
          FROM ev WHERE json_type(e, '$.details') = 'ARRAY'),
ind AS (SELECT file_id, doc_index, unnest(json_extract(doc, '$.data.kyc.individuals[*]')) AS i
        FROM docs WHERE json_type(doc, '$.data.kyc.individuals') = 'ARRAY')
SELECT det.file_id, det.doc_index, CAST(json_extract(e, '$.eventID') AS BIGINT) AS event_id,
       CAST(json_extract(d, '$.id') AS BIGINT) AS detail_id, CAST(json_extract(d, '$.partyId') AS BIGINT) AS party_id,
       json_extract_string(e, '$.eventType') AS event_type, json_extract_string(i, '$.fullName') AS full_name
FROM det LEFT JOIN ind ON det.file_id = ind.file_id AND det.doc_index = ind.doc_index
     AND CAST(json_extract(d, '$.partyId') AS BIGINT) = CAST(json_extract(i, '$.id') AS BIGINT)
"""
