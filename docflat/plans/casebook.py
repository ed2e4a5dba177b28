"""Reports over the current case book and over document versions.

The *current documents* are one per case reference, the last in version
order; :func:`docflat.operators.versions.current_documents` picks them with
a map-side-combined ``max_by``, so a case with very many versions never
lands whole in one task.  Per-case reports then work inside each current
document row (array functions), with no further shuffle unless they group
across cases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docflat.functions.columns import (
    blank,
    count_elements,
    decimal_text,
    norm,
    parse_time,
    score_value,
)
from docflat.operators.joins import checked_broadcast
from docflat.operators.ordering import ordered_within
from docflat.operators.versions import CURRENT_DOCUMENTS_REFERENCE_SQL, current_documents, version_key
from docflat.plans.corpus import case_documents, landing, table

RESULT_RANK = ["LOW", "MEDIUM", "HIGH", "REFER"]


def current(spark: SparkSession, tables_dir: str, fields, count_as: str | None = None) -> DataFrame:
    """Current documents (one per case reference) with ``file_id, doc_index, data``."""
    docs = case_documents(spark, tables_dir, fields)
    return current_documents(docs, ["file_id", "doc_index", "data"], count_as=count_as)


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "risk_rules")


def risk_rule_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk records of the current case book counted per catalog rule, plus rule ids unknown to the catalog."""
    cur = current(spark, tables_dir, ["data.risks.ruleId"])
    cited = (cur.select("case_reference", F.explode("data.risks").alias("r"))
             .select("case_reference", norm(F.col("r.ruleId")).alias("rule_key"))
             .where(~blank("rule_key"))
             .groupBy("rule_key")
             .agg(F.count(F.lit(1)).alias("n_risks"), F.count_distinct("case_reference").alias("case_count")))
    rules = checked_broadcast(catalog(spark, tables_dir).select("rule_id", "active"))
    joined = rules.join(cited, rules["rule_id"] == cited["rule_key"], "full_outer")
    return joined.select(
        F.coalesce("rule_id", "rule_key").alias("rule_id"),
        F.col("rule_id").isNotNull().alias("known"),
        F.col("active"),
        F.coalesce("n_risks", F.lit(0)).cast("bigint").alias("n_risks"),
        F.coalesce("case_count", F.lit(0)).cast("bigint").alias("case_count"),
    )


def exception_code_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exceptions of current individuals and companies counted per party type and normalised code."""
    cur = current(spark, tables_dir, ["data.kyc.individuals.id", "data.kyc.individuals.exceptions.code",
                                      "data.kyc.companies.id", "data.kyc.companies.exceptions.code"])

    def of(kind: str, path: str) -> DataFrame:
        parties = cur.select("case_reference", F.explode(path).alias("p"))
        return parties.select("case_reference", F.lit(kind).alias("party_type"), F.col("p.id").alias("party_id"),
                              F.explode("p.exceptions").alias("x"))

    rows = of("individual", "data.kyc.individuals").unionByName(of("company", "data.kyc.companies"))
    return (rows.groupBy("party_type", norm(F.col("x.code")).alias("code"))
            .agg(F.count(F.lit(1)).alias("n_exceptions"),
                 F.count_distinct("case_reference").alias("n_cases"),
                 F.count_distinct(F.struct("case_reference", "party_id")).alias("n_parties")))


def party_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every individual, company and business record named in the current case book."""
    cur = current(spark, tables_dir, [
        "data.kyc.individuals.id", "data.kyc.individuals.fullName", "data.kyc.individuals.nationality",
        "data.kyc.individuals.exceptions.id", "data.kyc.companies.id", "data.kyc.companies.partyName",
        "data.kyc.companies.countryOfIncorporation", "data.kyc.companies.exceptions.id", "data.kybs.id",
        "data.kybs.partyName", "data.kybs.registrationAddress.country"])

    def of(kind: str, path: str, name: str, country: Column, exceptions: bool) -> DataFrame:
        p = cur.select("case_reference", F.explode(path).alias("p"))
        return p.select("case_reference", F.lit(kind).alias("party_type"), F.col("p.id").alias("party_id"),
                        F.col(f"p.{name}").alias("name"), country.alias("country"),
                        (count_elements(F.col("p.exceptions")) if exceptions else F.lit(0)).alias("n_exceptions"))

    return (of("individual", "data.kyc.individuals", "fullName", F.col("p.nationality"), True)
            .unionByName(of("company", "data.kyc.companies", "partyName", F.col("p.countryOfIncorporation"), True))
            .unionByName(of("kyb", "data.kybs", "partyName", F.col("p.registrationAddress.country"), False)))


def portfolio_case_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current case book per portfolio: cases, closed, high-risk, average risks, individuals."""
    cur = current(spark, tables_dir, ["data.reviewCase.portfolioCode", "data.reviewCase.caseStatus",
                                      "data.risks.result", "data.kyc.individuals.id"])
    return (cur.groupBy(F.col("data.reviewCase.portfolioCode").alias("portfolio_code"))
            .agg(F.count(F.lit(1)).alias("n_cases"),
                 F.count_if(norm(F.col("data.reviewCase.caseStatus")) == "CLOSED").alias("n_closed"),
                 F.count_if(F.coalesce(F.exists("data.risks", lambda r: norm(r.getField("result")) == "HIGH"),
                                       F.lit(False))).alias("n_high"),
                 F.avg(count_elements(F.col("data.risks"))).cast("double").alias("avg_risks"),
                 F.sum(count_elements(F.col("data.kyc.individuals"))).cast("bigint").alias("n_individuals")))


def case_risk_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current case's risk count, top score, worst result, unknown rules and categories."""
    cur = current(spark, tables_dir, ["data.risks"])
    rules = checked_broadcast(catalog(spark, tables_dir).select(F.col("rule_id").alias("known_rule")))
    risks = cur.select("case_reference", F.posexplode_outer("data.risks").alias("pos", "r"))
    risks = risks.join(rules, norm(F.col("r.ruleId")) == F.col("known_rule"), "left")
    rank = F.array_position(F.array(*[F.lit(x) for x in RESULT_RANK]), norm(F.col("r.result")))
    profile = risks.groupBy("case_reference").agg(
        F.count("pos").cast("int").alias("n_risks"),
        F.max(score_value(F.col("r.score"))).alias("max_score"),
        F.max(F.when(rank > 0, rank)).alias("worst_rank"),
        F.count_if(F.col("pos").isNotNull() & ~blank(F.col("r.ruleId")) & F.col("known_rule").isNull())
        .cast("int").alias("n_unknown_rules"),
        F.array_sort(F.collect_set("r.category")).alias("categories"),
    )
    return profile.select(
        "case_reference", "n_risks", "max_score",
        F.when(F.col("worst_rank").isNotNull(),
               F.element_at(F.array(*[F.lit(x) for x in RESULT_RANK]), F.col("worst_rank").cast("int")))
        .alias("worst_result"),
        "n_unknown_rules", "categories")


def kyb_trading_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business-activity questions of the current case book: asked, yes, no, yes share, cases."""
    cur = current(spark, tables_dir, ["data.kybs.tradingActivities.details.questionId",
                                      "data.kybs.tradingActivities.details.questionResponse"])
    q = (cur.select("case_reference", F.explode("data.kybs").alias("k"))
         .select("case_reference", F.explode("k.tradingActivities").alias("a"))
         .select("case_reference", F.explode("a.details").alias("d")))
    agg = q.groupBy(F.col("d.questionId").alias("question_id")).agg(
        F.count(F.lit(1)).alias("n_asked"),
        F.count_if(F.col("d.questionResponse") == F.lit(True)).alias("n_yes"),
        F.count_if(F.col("d.questionResponse") == F.lit(False)).alias("n_no"),
        F.count_distinct("case_reference").alias("n_cases"))
    answered = F.col("n_yes") + F.col("n_no")
    return agg.select("question_id", "n_asked", "n_yes", "n_no",
                      F.when(answered > 0, F.col("n_yes") / answered).cast("double").alias("yes_share"), "n_cases")


def monthly_risk_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current risks per category and update month, with running totals over the months."""
    cur = current(spark, tables_dir, ["data.risks.category", "data.risks.result", "data.risks.lastUpdateTimeStamp"])
    r = cur.select(F.explode("data.risks").alias("r")).select(
        F.col("r.category").alias("category"),
        F.trunc(F.to_date(parse_time(F.col("r.lastUpdateTimeStamp"))), "MM").alias("month"),
        (norm(F.col("r.result")) == "HIGH").alias("is_high"))
    monthly = r.where(F.col("month").isNotNull()).groupBy("category", "month").agg(
        F.count(F.lit(1)).alias("n_risks"), F.count_if("is_high").alias("n_high"))
    w = Window.partitionBy("category").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select("category", "month", "n_risks", "n_high",
                          F.sum("n_risks").over(w).cast("bigint").alias("cum_risks"),
                          F.sum("n_high").over(w).cast("bigint").alias("cum_high"))


def ownership_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current case's total declared financial ownership, flagged above 100 or unreadable."""
    cur = current(spark, tables_dir, ["data.kyc.individuals.financialOwnership"])
    inds = F.col("data.kyc.individuals")

    def value(i: Column) -> Column:
        return decimal_text(i.getField("financialOwnership"))

    total = F.aggregate(inds, F.lit(0).cast("decimal(10,2)"),
                        lambda acc, i: (acc + F.coalesce(value(i), F.lit(0).cast("decimal(10,2)"))).cast("decimal(10,2)"))
    return cur.where(F.size(inds) > 0).select(
        "case_reference",
        F.size(inds).cast("int").alias("n_individuals"),
        total.alias("total_ownership"),
        F.size(F.filter(inds, lambda i: value(i).isNull())).cast("int").alias("n_unreadable"),
        (total > 100).alias("over_100"))


def case_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of each case's status, one row per readable version.

    Ordered with :func:`docflat.operators.ordering.ordered_within`, so a case
    with very many versions is split over many tasks.
    """
    docs = case_documents(spark, tables_dir, ["data.reviewCase.caseStatus"])
    docs = docs.where(F.col("case_reference").isNotNull() & F.col("version_ts").isNotNull())
    rows = docs.select("case_reference", "version_ts", "landed_at", "file_id", "doc_index",
                       F.col("data.reviewCase.caseStatus").alias("case_status"))
    ranked = ordered_within(rows, "case_reference", ["version_ts", "landed_at", "file_id", "doc_index"],
                            lead=["version_ts"])
    return ranked.select("case_reference", "file_id", "doc_index", "case_status",
                         F.col("version_ts").alias("valid_from"), F.col("next_version_ts").alias("valid_to"),
                         (F.col("position") == F.col("group_size")).alias("is_current"))


def address_change_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Details whose recorded data changed, one per case and detail id, from the latest version."""
    docs = case_documents(spark, tables_dir, ["data.reviewCase.reviewEvents.eventType",
                                              "data.reviewCase.reviewEvents.details"])
    d = (docs.select("case_reference", "version_ts", "landed_at", "file_id", "doc_index",
                     F.posexplode("data.reviewCase.reviewEvents").alias("ev_pos", "e"))
         .select("*", F.posexplode("e.details").alias("det_pos", "d")))
    changed = d.where(F.col("case_reference").isNotNull() & F.col("d.oldData").isNotNull()
                      & ~norm(F.col("d.oldData")).eqNullSafe(norm(F.col("d.newData"))))
    order = F.struct(version_key(), F.col("ev_pos"), F.col("det_pos"))
    picked = changed.groupBy("case_reference", F.col("d.id").alias("detail_id")).agg(
        F.max_by(F.struct(F.col("d.party").alias("party"), F.col("d.oldData").alias("old_data"),
                          F.col("d.newData").alias("new_data"), F.col("e.eventType").alias("event_type")),
                 order).alias("v"))
    return picked.select("case_reference", "detail_id", "v.party", "v.old_data", "v.new_data", "v.event_type")


# Reference SQL (DuckDB dialect, over the landing table as ``case_files``) for duplicate_file_groups.
DUPLICATE_FILE_GROUPS_SQL = """
SELECT file_id,
       min(file_id) OVER same_bytes AS group_id,
       CAST(count(*) OVER same_bytes AS INTEGER) AS group_size,
       row_number() OVER (PARTITION BY raw_bytes ORDER BY landed_at, file_id) = 1 AS is_first
FROM case_files
WHERE octet_length(raw_bytes) > 0
WINDOW same_bytes AS (PARTITION BY raw_bytes)
QUALIFY count(*) OVER same_bytes > 1
"""


def duplicate_file_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files whose bytes are identical, grouped.

    Files are grouped by length and SHA-256 of their bytes, so only the
    digest is shuffled, never the bytes.
    """
    files = landing(spark, tables_dir).where(F.length("raw_bytes") > 0).select(
        "file_id", "landed_at", F.sha2("raw_bytes", 256).alias("digest"), F.length("raw_bytes").alias("size"))
    groups = files.groupBy("digest", "size").agg(
        F.count(F.lit(1)).alias("group_size"), F.min("file_id").alias("group_id"),
        F.min_by("file_id", F.struct("landed_at", "file_id")).alias("first_id")).where("group_size > 1")
    return files.join(groups, ["digest", "size"]).select(
        "file_id", "group_id", F.col("group_size").cast("int").alias("group_size"),
        (F.col("file_id") == F.col("first_id")).alias("is_first"))


def late_version_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document versions that landed after a newer version of their case had already landed.

    One row per document with a case reference, in landing order within its
    case: ``newer_landed_before`` is true when some earlier landing of the
    case is later in version order, so this version did not become current
    when it arrived.  ``latest_version_ts`` is the newest version time seen
    among the earlier landings.  Ordered with
    :func:`docflat.operators.ordering.ordered_within`, so a case with very
    many versions is split over many tasks.
    """
    docs = case_documents(spark, tables_dir, []).where(F.col("case_reference").isNotNull())
    rows = docs.select("case_reference", "file_id", "doc_index", "landed_at", "version_ts",
                       version_key().alias("version"))
    ranked = ordered_within(rows, "case_reference", ["landed_at", "file_id", "doc_index"], max_before=["version"])
    return ranked.select(
        "case_reference", "file_id", "doc_index", "landed_at", "version_ts",
        F.col("position").alias("landing_no"),
        F.coalesce(F.col("max_before_version") > F.col("version"), F.lit(False)).alias("newer_landed_before"),
        F.col("max_before_version").getField("version_ts").alias("latest_version_ts"))


# Reference SQL (DuckDB, over ``case_files``) for portfolio_case_summary: the current case book per portfolio.
PORTFOLIO_SUMMARY_REFERENCE_SQL = CURRENT_DOCUMENTS_REFERENCE_SQL + r"""
SELECT json_extract_string(c.doc, '$.data.reviewCase.portfolioCode') AS portfolio_code, count(*) AS n_cases,
       count(*) FILTER (WHERE upper(regexp_replace(json_extract_string(c.doc, '$.data.reviewCase.caseStatus'), '^\s+|\s+$', '', 'g')) = 'CLOSED') AS n_closed,
       count(*) FILTER (WHERE len(list_filter(json_extract_string(c.doc, '$.data.risks[*].result'),
                                              lambda x: upper(regexp_replace(x, '^\s+|\s+$', '', 'g')) = 'HIGH')) > 0) AS n_high,
       avg(CASE WHEN json_type(c.doc, '$.data.risks') = 'ARRAY' THEN json_array_length(c.doc, '$.data.risks') ELSE 0 END) AS avg_risks,
       CAST(sum(CASE WHEN json_type(c.doc, '$.data.kyc.individuals') = 'ARRAY'
                     THEN json_array_length(c.doc, '$.data.kyc.individuals') ELSE 0 END) AS BIGINT) AS n_individuals
FROM cur GROUP BY 1
"""


# Reference SQL (DuckDB, over ``case_files``) for kyb_trading_questions: business-activity question tallies of the current case book.
KYB_QUESTIONS_REFERENCE_SQL = CURRENT_DOCUMENTS_REFERENCE_SQL + r"""
, k AS (SELECT case_reference, unnest(json_extract(c.doc, '$.data.kybs[*]')) AS k FROM cur
        WHERE json_type(c.doc, '$.data.kybs') = 'ARRAY'),
a AS (SELECT case_reference, unnest(json_extract(k, '$.tradingActivities[*]')) AS a FROM k
      WHERE json_type(k, '$.tradingActivities') = 'ARRAY'),
q AS (SELECT case_reference, unnest(json_extract(a, '$.details[*]')) AS q FROM a WHERE json_type(a, '$.details') = 'ARRAY'),
g AS (SELECT json_extract_string(q, '$.questionId') AS question_id, count(*) AS n_asked,
             count(*) FILTER (WHERE json_type(q, '$.questionResponse') = 'BOOLEAN' AND CAST(json_extract(q, '$.questionResponse') AS BOOLEAN)) AS n_yes,
             count(*) FILTER (WHERE json_type(q, '$.questionResponse') = 'BOOLEAN' AND NOT CAST(json_extract(q, '$.questionResponse') AS BOOLEAN)) AS n_no,
             count(DISTINCT case_reference) AS n_cases
      FROM q GROUP BY 1)
SELECT question_id, n_asked, n_yes, n_no, CASE WHEN n_yes + n_no > 0 THEN n_yes / (n_yes + n_no) END AS yes_share, n_cases FROM g
"""


# Reference SQL (DuckDB, over ``case_files``) for exception_code_summary: exceptions of current parties per party type and code.
EXCEPTION_CODES_REFERENCE_SQL = CURRENT_DOCUMENTS_REFERENCE_SQL + r"""
, p AS (SELECT case_reference, 'individual' AS party_type, unnest(json_extract(c.doc, '$.data.kyc.individuals[*]')) AS p FROM cur
        WHERE json_type(c.doc, '$.data.kyc.individuals') = 'ARRAY'
        UNION ALL
        SELECT case_reference, 'company', unnest(json_extract(c.doc, '$.data.kyc.companies[*]')) FROM cur
        WHERE json_type(c.doc, '$.data.kyc.companies') = 'ARRAY'),
x AS (SELECT case_reference, party_type, CAST(json_extract(p, '$.id') AS BIGINT) AS party_id,
             unnest(json_extract(p, '$.exceptions[*]')) AS x FROM p WHERE json_type(p, '$.exceptions') = 'ARRAY')
SELECT party_type, upper(regexp_replace(json_extract_string(x, '$.code'), '^\s+|\s+$', '', 'g')) AS code, count(*) AS n_exceptions, count(DISTINCT case_reference) AS n_cases,
       count(DISTINCT struct_pack(c := case_reference, p := party_id)) AS n_parties
FROM x GROUP BY 1, 2
"""
