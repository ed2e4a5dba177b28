"""Current-case reports, feed reports, upserts and scans against brute-force computations."""

import json
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from docflat.plans import casebook, feed, upserts
from tests.reference import arr, case_reference, documents, get, landed, score_value, text
from tests.test_queries import current_by_case
from tests.test_sql_queries import blank, norm, parse_ts, rec


@pytest.fixture(scope="module")
def current(tables_small):
    best, counts = current_by_case(tables_small)
    return {ref: b[3] for ref, b in best.items()}


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("which", ["tables_small", "tables_odd"])
def test_risk_rule_coverage(spark, which, request):
    tables_small = request.getfixturevalue(which)
    current = {ref: b[3] for ref, b in current_by_case(tables_small)[0].items()}
    rules = {r["rule_id"]: r["active"] for r in pq.read_table(f"{tables_small}/risk_rules.parquet").to_pylist()}
    n, cases = Counter(), defaultdict(set)
    for ref, d in current.items():
        for r in arr(get(d, "data", "risks")):
            k = norm(rec(r).get("ruleId"))
            if not blank(k):
                n[k] += 1
                cases[k].add(ref)
    want = Counter((k, True, a, n[k], len(cases[k])) for k, a in rules.items())
    want.update((k, False, None, n[k], len(cases[k])) for k in n if k not in rules)
    assert rows(casebook.risk_rule_coverage(spark, tables_small)) == want


def test_exception_code_summary(spark, tables_small, current):
    g = defaultdict(lambda: [0, set(), set()])
    for ref, d in current.items():
        for kind, path in (("individual", ("data", "kyc", "individuals")), ("company", ("data", "kyc", "companies"))):
            for p in arr(get(d, *path)):
                for x in arr(rec(p).get("exceptions")):
                    row = g[(kind, norm(rec(x).get("code")))]
                    row[0] += 1
                    row[1].add(ref)
                    row[2].add((ref, rec(p).get("id")))
    want = Counter((k[0], k[1], v[0], len(v[1]), len(v[2])) for k, v in g.items())
    assert rows(casebook.exception_code_summary(spark, tables_small)) == want


def test_party_directory(spark, tables_small, current):
    want = Counter()
    for ref, d in current.items():
        for x in arr(get(d, "data", "kyc", "individuals")):
            x = rec(x)
            want[(ref, "individual", x.get("id"), text(x.get("fullName")), text(x.get("nationality")),
                  len(arr(x.get("exceptions"))))] += 1
        for x in arr(get(d, "data", "kyc", "companies")):
            x = rec(x)
            want[(ref, "company", x.get("id"), text(x.get("partyName")), text(x.get("countryOfIncorporation")),
                  len(arr(x.get("exceptions"))))] += 1
        for x in arr(get(d, "data", "kybs")):
            x = rec(x)
            want[(ref, "kyb", x.get("id"), text(x.get("partyName")),
                  text(get(x, "registrationAddress", "country")), 0)] += 1
    assert rows(casebook.party_directory(spark, tables_small)) == want


def test_portfolio_case_summary(spark, tables_small, current):
    g = defaultdict(list)
    for ref, d in current.items():
        g[text(get(d, "data", "reviewCase", "portfolioCode"))].append(d)
    got = {r.portfolio_code: r for r in casebook.portfolio_case_summary(spark, tables_small).collect()}
    assert set(got) == set(g)
    for pc, ds in g.items():
        r = got[pc]
        assert r.n_cases == len(ds)
        assert r.n_closed == sum(1 for d in ds if norm(get(d, "data", "reviewCase", "caseStatus")) == "CLOSED")
        assert r.n_high == sum(1 for d in ds if any(norm(rec(x).get("result")) == "HIGH"
                                                    for x in arr(get(d, "data", "risks"))))
        assert abs(r.avg_risks - sum(len(arr(get(d, "data", "risks"))) for d in ds) / len(ds)) < 1e-9
        assert r.n_individuals == sum(len(arr(get(d, "data", "kyc", "individuals"))) for d in ds)


def test_case_risk_profile(spark, tables_small, current):
    known = {r["rule_id"] for r in pq.read_table(f"{tables_small}/risk_rules.parquet").to_pylist()}
    order = ["LOW", "MEDIUM", "HIGH", "REFER"]
    want = Counter()
    for ref, d in current.items():
        rs = arr(get(d, "data", "risks"))
        vals = [v for v in (score_value(rec(r).get("score")) for r in rs) if v is not None]
        ranks = [order.index(norm(rec(r).get("result"))) for r in rs if norm(rec(r).get("result")) in order]
        unknown = sum(1 for r in rs if not blank(rec(r).get("ruleId")) and norm(rec(r).get("ruleId")) not in known)
        cats = tuple(sorted({text(rec(r).get("category")) for r in rs if rec(r).get("category") is not None}))
        want[(ref, len(rs), max(vals) if vals else None, order[max(ranks)] if ranks else None, unknown, cats)] += 1
    got = Counter((r.case_reference, r.n_risks, r.max_score, r.worst_result, r.n_unknown_rules,
                   tuple(r.categories)) for r in casebook.case_risk_profile(spark, tables_small).collect())
    assert got == want


def test_kyb_trading_questions(spark, tables_small, current):
    g = defaultdict(lambda: [0, 0, 0, set()])
    for ref, d in current.items():
        for k in arr(get(d, "data", "kybs")):
            for a in arr(rec(k).get("tradingActivities")):
                for q in arr(rec(a).get("details")):
                    row = g[text(rec(q).get("questionId"))]
                    row[0] += 1
                    row[1] += rec(q).get("questionResponse") is True
                    row[2] += rec(q).get("questionResponse") is False
                    row[3].add(ref)
    want = Counter((k, v[0], v[1], v[2], v[1] / (v[1] + v[2]) if v[1] + v[2] else None, len(v[3]))
                   for k, v in g.items())
    assert rows(casebook.kyb_trading_questions(spark, tables_small)) == want


def test_monthly_risk_trend(spark, tables_small, current):
    g = defaultdict(lambda: [0, 0])
    for d in current.values():
        for r in arr(get(d, "data", "risks")):
            ts = parse_ts(rec(r).get("lastUpdateTimeStamp"))
            if ts is None:
                continue
            row = g[(text(rec(r).get("category")), ts.date().replace(day=1))]
            row[0] += 1
            row[1] += norm(rec(r).get("result")) == "HIGH"
    want = Counter()
    by_cat = defaultdict(list)
    for (c, m), v in g.items():
        by_cat[c].append((m, v))
    for c, ms in by_cat.items():
        cr = ch = 0
        for m, (n, h) in sorted(ms):
            cr, ch = cr + n, ch + h
            want[(c, m, n, h, cr, ch)] += 1
    assert rows(casebook.monthly_risk_trend(spark, tables_small)) == want


def test_duplicate_file_groups(spark, tables_small):
    g = defaultdict(list)
    for r in landed(tables_small):
        if r["raw_bytes"]:
            g[r["raw_bytes"]].append(r)
    want = Counter()
    for members in g.values():
        if len(members) > 1:
            first = min(members, key=lambda r: (r["landed_at"], r["file_id"]))["file_id"]
            gid = min(r["file_id"] for r in members)
            for r in members:
                want[(r["file_id"], gid, len(members), r["file_id"] == first)] += 1
    assert rows(casebook.duplicate_file_groups(spark, tables_small)) == want


def test_risk_current_upsert(spark, tables_small):
    best = {}
    for f, i, landed_at, d in documents(tables_small):
        ts = parse_ts(get(d, "data", "reviewCase", "lastUpdateTimeStamp"))
        for p, r in enumerate(arr(get(d, "data", "risks"))):
            r = rec(r)
            if r.get("id") is None:
                continue
            key = (ts is not None, ts or landed_at, landed_at, f, i, p)
            if r["id"] not in best or key > best[r["id"]][0]:
                best[r["id"]] = (key, f, r)
    want = Counter((rid, text(r.get("caseReferenceNumber")), text(r.get("category")), text(r.get("result")),
                    text(r.get("ruleId")), score_value(r.get("score")), f, parse_ts(r.get("lastUpdateTimeStamp")))
                   for rid, (_, f, r) in best.items())
    assert rows(upserts.risk_current_upsert(spark, tables_small)) == want


def messages(tables_small):
    seen = {}
    for r in pq.read_table(f"{tables_small}/case_events.parquet").to_pylist():
        seen.setdefault(r["msg_offset"], r)
    out = []
    for r in seen.values():
        m = None
        if r["payload"] is not None:
            try:
                v = json.loads(r["payload"], parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
                m = v if isinstance(v, dict) else None
            except ValueError:
                m = None
        out.append((r, m))
    return out


@pytest.mark.parametrize("which", ["tables_small", "tables_odd"])
def test_feed_case_activity(spark, which, request):
    tables_small = request.getfixturevalue(which)
    g = defaultdict(list)
    for r, m in messages(tables_small):
        g[r["msg_key"]].append((r, m))
    want = Counter()
    for k, ms in g.items():
        created = [parse_ts(m.get("createDate")) if m else None for _, m in ms]
        cs = [c for c in created if c is not None]
        late = sum(1 for (r, _), c in zip(ms, created) if c is not None and r["arrived_at"] > c + timedelta(hours=24))
        want[(k, len(ms), sum(1 for r, _ in ms if r["payload"] is None), min(cs) if cs else None,
              max(cs) if cs else None, late, max(r["arrived_at"] for r, _ in ms))] += 1
    assert rows(feed.feed_case_activity(spark, tables_small)) == want


@pytest.mark.parametrize("which", ["tables_small", "tables_odd"])
def test_case_event_reconcile(spark, which, request):
    tables_small = request.getfixturevalue(which)
    fed, held = set(), set()
    for _, m in messages(tables_small):
        if m is None:
            continue
        eid = text(m.get("eventID"))
        eid = int(eid.strip()) if eid is not None and eid.strip().isdigit() else None
        if m.get("caseReferenceNumber") is not None and eid is not None:
            fed.add((text(m["caseReferenceNumber"]), eid))
    for _, _, _, d in documents(tables_small):
        ref = case_reference(d)
        for e in arr(get(d, "data", "reviewCase", "reviewEvents")):
            if ref is not None and rec(e).get("eventID") is not None:
                held.add((ref, rec(e)["eventID"]))
    g = defaultdict(lambda: [0, 0, 0])
    for k in fed | held:
        g[k[0]][0 if k not in held else 1 if k not in fed else 2] += 1
    want = Counter((c, v[0], v[1], v[2]) for c, v in g.items())
    assert rows(feed.case_event_reconcile(spark, tables_small)) == want


@pytest.mark.parametrize("which", ["tables_small", "tables_odd"])
def test_approx_top_cases_bounds(spark, which, request):
    tables_small = request.getfixturevalue(which)
    counts = Counter(r["msg_key"] for r, _ in messages(tables_small) if r["msg_key"] is not None)
    n = sum(counts.values())
    top = feed.approx_top_cases(spark, tables_small).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    for r in top:
        assert abs(r.est_messages - counts[r.msg_key]) <= 0.001 * n
    ordered = sorted(counts.values(), reverse=True)
    eleventh = ordered[10] if len(ordered) > 10 else 0
    listed = {r.msg_key for r in top}
    for k, c in counts.items():
        if c > eleventh + 0.002 * n:
            assert k in listed


def test_duplicate_file_groups_equals_reference_sql(spark, tables_small):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW case_files AS SELECT * FROM read_parquet('{tables_small}/case_files.parquet')")
    want = Counter(con.execute(casebook.DUPLICATE_FILE_GROUPS_SQL).fetchall())
    assert rows(casebook.duplicate_file_groups(spark, tables_small)) == want


def test_address_change_audit(spark, tables_small):
    from tests.test_queries import _version_ts

    latest = {}
    for f, i, landed_at, d in documents(tables_small):
        ref, ts = case_reference(d), _version_ts(d)
        if ref is None:
            continue
        for ep, e in enumerate(arr(get(d, "data", "reviewCase", "reviewEvents"))):
            for dp, x in enumerate(arr(rec(e).get("details"))):
                x = rec(x)
                if x.get("oldData") is None or norm(x.get("oldData")) == norm(x.get("newData")):
                    continue
                key, order = (ref, x.get("id")), (ts is not None, ts or landed_at, landed_at, f, i, ep, dp)
                if key not in latest or order > latest[key][0]:
                    latest[key] = (order, x, rec(e))
    want = Counter((k[0], k[1], text(x.get("party")), text(x.get("oldData")), text(x.get("newData")),
                    text(e.get("eventType"))) for k, (_, x, e) in latest.items())
    assert rows(casebook.address_change_audit(spark, tables_small)) == want


def test_result_model_scores_every_risk(spark, tables_small):
    from docflat.plans import model

    features = model.risk_features(spark, tables_small)
    fitted, accuracy = model.train(features)
    scored = model.score(fitted, features)
    assert scored.count() == features.count()
    assert scored.where("confidence < 0 OR confidence > 1 OR predicted_result IS NULL").count() == 0
    # Results in these tables do not depend on the inputs, so accuracy stays near one in four.
    assert 0.1 <= accuracy <= 0.5


def test_result_model_learns_a_real_dependency(spark):
    import random

    from docflat.plans import model
    from tests.test_golden import landed

    rng = random.Random(5)
    payloads = []
    for d in range(60):
        # Made-up risks whose result follows the score: at least 50 is HIGH, else LOW.
        risks = []
        for k in range(10):
            score = rng.randint(0, 99)
            risks.append({"id": d * 100 + k, "category": rng.choice(["PEP", "GEOGRAPHY", "PRODUCT"]),
                          "score": str(score), "result": "HIGH" if score >= 50 else "LOW", "ruleId": "RR-101"})
        payloads.append(json.dumps({"data": {"risks": risks}}).encode())
    features = model.risk_features_of(landed(spark, payloads), spark.createDataFrame(
        [("RR-101", 1.0, True)], "rule_id string, weight double, active boolean"))
    fitted, accuracy = model.train(features)
    assert accuracy > 0.9


def test_late_version_landings(spark, tables_small):
    from tests.test_queries import _version_ts

    by_case = defaultdict(list)
    for f, i, landed_at, d in documents(tables_small):
        ref = case_reference(d)
        if ref is not None:
            ts = _version_ts(d)
            by_case[ref].append(((landed_at, f, i), (ts is not None, ts or landed_at, landed_at, f, i), ts))
    want = Counter()
    for ref, docs in by_case.items():
        docs.sort()
        best = None
        for n, (landing, version, ts) in enumerate(docs, start=1):
            want[(ref, landing[1], landing[2], landing[0], ts, n, best is not None and best[0] > version,
                  None if best is None else best[1])] += 1
            if best is None or version > best[0]:
                best = (version, ts)
    assert rows(casebook.late_version_landings(spark, tables_small)) == want


def test_upsert_of_no_documents_is_empty(spark, tmp_path):
    from tests.test_golden import landed

    # Made-up landing with only a broken file: nothing to merge.
    files = landed(spark, [b'{"data": '])
    table = upserts.case_table(spark, str(tmp_path / "current"))
    state = upserts.merge_in_landing_order(table, files, upserts.case_rows)
    assert state.count() == 0 and "n_versions" in state.columns


def test_compaction_keeps_state_and_idempotence(spark, tables, tmp_path):
    from docflat.plans.corpus import landing

    files = landing(spark, tables)
    table = upserts.case_table(spark, str(tmp_path / "current"))
    batches = list(upserts.batches_by_landing_month(files))
    for batch in batches:
        table.merge(upserts.case_rows(batch))
    before = rows(table.state().drop("bucket"))
    table.compact()
    assert rows(table.state().drop("bucket")) == before
    # Re-merging every batch after compaction changes nothing.
    for batch in batches:
        table.merge(upserts.case_rows(batch))
    assert rows(table.state().drop("bucket")) == before


def test_components_of_a_long_chain(spark):
    from docflat.plans.graph import components

    # Made-up chain of 200 nodes, each sharing one key with the next, plus an isolated node.
    nodes = spark.createDataFrame([(f"n{i:04d}",) for i in range(201)], "node string")
    edges = spark.createDataFrame([(f"n{i:04d}", f"k{i}") for i in range(199)] +
                                  [(f"n{i + 1:04d}", f"k{i}") for i in range(199)], "node string, key string")
    got = {r.node: r.component for r in components(spark, nodes, edges).collect()}
    assert all(got[f"n{i:04d}"] == "n0000" for i in range(200)) and got["n0200"] == "n0200"
