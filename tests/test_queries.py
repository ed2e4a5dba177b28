"""Query results against brute-force computations over the same tables."""

from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from docflat.plans import approx, casebook, document_sql, graph, upserts
from tests.reference import arr, case_reference, documents, get, score_value, text

DATASETS = ["tables", "tables_small", "tables_odd"]


def _version_ts(doc):
    import re
    from datetime import datetime

    t = get(doc, "data", "reviewCase", "lastUpdateTimeStamp")
    if isinstance(t, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", t):
        try:
            return datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
    return None


def current_by_case(tables_dir):
    best = {}
    counts = Counter()
    for file_id, idx, landed_at, doc in documents(tables_dir):
        ref = case_reference(doc)
        if ref is None:
            continue
        counts[ref] += 1
        ts = _version_ts(doc)
        key = (ts is not None, ts or landed_at, landed_at, file_id, idx)
        if ref not in best or key > best[ref][0]:
            best[ref] = (key, file_id, idx, doc)
    return best, counts


def test_case_current_upsert(spark, tables_small):
    best, counts = current_by_case(tables_small)
    got = {r.case_reference: (r.file_id, r.doc_index, r.case_status, r.n_versions)
           for r in upserts.case_current_upsert(spark, tables_small).collect()}
    want = {ref: (b[1], b[2], text(get(b[3], "data", "reviewCase", "caseStatus")), counts[ref]) for ref, b in best.items()}
    assert got == want


def test_sql_aggregate(spark, tables_small):
    groups = defaultdict(list)
    for _, _, _, doc in documents(tables_small):
        for r in arr(get(doc, "data", "risks")):
            r = r if isinstance(r, dict) else {}
            groups[text(r.get("category"))].append(r)
    got = {r.category: r for r in document_sql.sql_aggregate(spark, tables_small).collect()}
    assert set(got) == set(groups)
    for cat, rs in groups.items():
        vals = [v for v in (score_value(r.get("score")) for r in rs) if v is not None]
        row = got[cat]
        assert row.n_risks == len(rs)
        assert row.n_high == sum(1 for r in rs if (text(r.get("result")) or "").strip().upper() == "HIGH")
        assert row.n_scored == len(vals)
        assert row.max_score == (max(vals) if vals else None)
        if vals:
            assert abs(row.avg_score - float(sum(vals) / len(vals))) < 1e-9


def test_shared_party_components(spark, tables_small):
    best, _ = current_by_case(tables_small)
    parent = {ref: ref for ref in best}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = defaultdict(set)
    for ref, (_, _, _, doc) in best.items():
        for i in arr(get(doc, "data", "kyc", "individuals")):
            i = i if isinstance(i, dict) else {}
            email, name, born = text(i.get("email")), text(i.get("fullName")), text(i.get("birthDate"))
            if email and email.strip():
                owners["e:" + email.strip().upper()].add(ref)
            if name and name.strip() and born and born.strip():
                owners["n:" + " ".join(name.split()).upper() + "|" + born].add(ref)
    for refs in owners.values():
        refs = sorted(refs)
        for r in refs[1:]:
            a, b = find(refs[0]), find(r)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for ref in best:
        members[find(ref)].append(ref)
    want = {ref: (min(members[find(ref)]), len(members[find(ref)])) for ref in best}
    got = {r.case_reference: (r.component, r.size) for r in graph.shared_party_components(spark, tables_small).collect()}
    assert got == want


def test_approx_distinct_parties_within_bounds(spark, tables_small):
    inds, cases = defaultdict(set), defaultdict(set)
    for _, _, _, doc in documents(tables_small):
        pc = text(get(doc, "data", "reviewCase", "portfolioCode"))
        ref = case_reference(doc)
        if ref is not None:
            cases[pc].add(ref)
        else:
            cases.setdefault(pc, set())
        for i in arr(get(doc, "data", "kyc", "individuals")):
            if isinstance(i, dict) and i.get("id") is not None:
                inds[pc].add(i["id"])
    got = {r.portfolio_code: r for r in approx.approx_distinct_parties(spark, tables_small).collect()}

    def close(est, exact):
        return abs(est - exact) <= 2 if exact < 40 else abs(est - exact) <= 0.05 * exact

    for pc in cases:
        assert close(got[pc].est_cases, len(cases[pc]))
        assert close(got[pc].est_individuals, len(inds[pc]))


def test_ownership_check(spark, tables_small):
    best, _ = current_by_case(tables_small)
    got = {r.case_reference: r for r in casebook.ownership_check(spark, tables_small).collect()}
    for ref, (_, _, _, doc) in best.items():
        inds = arr(get(doc, "data", "kyc", "individuals"))
        if not inds:
            assert ref not in got
            continue
        vals = [score_value((i or {}).get("financialOwnership")) if isinstance(i, dict) else None for i in inds]
        total = sum((v for v in vals if v is not None), Decimal("0.00"))
        assert got[ref].n_individuals == len(inds)
        assert got[ref].total_ownership == total
        assert got[ref].n_unreadable == sum(1 for v in vals if v is None)


def test_sql_window_equals_reference_sql(spark, tables_small):
    from docflat.plans.corpus import case_documents

    got = document_sql.sql_window(spark, tables_small)
    ref = document_sql.query(case_documents(spark, tables_small, ["data.reviewCase.caseStatus"]),
                             document_sql.VERSION_WINDOW_SQL)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, ref.select(*got.columns).collect()))


def test_case_status_history(spark, tables_small):
    got = {(r.file_id, r.doc_index): r for r in casebook.case_status_history(spark, tables_small).collect()}
    by_case = defaultdict(list)
    for file_id, idx, landed_at, doc in documents(tables_small):
        ref, ts = case_reference(doc), _version_ts(doc)
        if ref is not None and ts is not None:
            by_case[ref].append((ts, landed_at, file_id, idx, doc))
    n = 0
    for ref, versions in by_case.items():
        versions.sort(key=lambda v: v[:4])
        for i, (ts, _, file_id, idx, doc) in enumerate(versions):
            row = got[(file_id, idx)]
            assert row.case_reference == ref and row.valid_from == ts
            assert row.valid_to == (versions[i + 1][0] if i + 1 < len(versions) else None)
            assert row.is_current == (i + 1 == len(versions))
            assert row.case_status == text(get(doc, "data", "reviewCase", "caseStatus"))
            n += 1
    assert n == len(got)
