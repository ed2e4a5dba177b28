"""Changes between case versions, the version in force at an event and field profiles, against plain Python over the same tables."""

import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from docflat.plans import changes
from tests.reference import case_reference, classify, documents, get, landed, text
from tests.test_schema_and_feed import payload_object
from tests.test_sql_queries import parse_ts


class Written(str):
    """A number as written."""


EXACT = json.JSONDecoder(parse_float=Written, parse_int=Written)


def exact_documents(folder):
    """[(file_id, doc_index, landed_at, doc)] with numbers as written."""
    found = []
    for row in landed(folder):
        if classify(row["file_path"], row["raw_bytes"])[0] == "valid":
            root = EXACT.decode(row["raw_bytes"].decode("utf-8-sig"))
            found += [(row["file_id"], i, row["landed_at"], doc) for i, doc in enumerate(root if isinstance(root, list) else [root])]
    return found


def versions(docs):
    """Documents of each case in version order, as ``(version_ts, landed_at, file_id, doc_index, doc)``."""
    cases = defaultdict(list)
    for file_id, i, landed_at, doc in docs:
        if (reference := case_reference(doc)) is not None:
            cases[reference].append((parse_ts(get(doc, "data", "reviewCase", "lastUpdateTimeStamp")), landed_at, file_id, i, doc))
    for rows in cases.values():
        rows.sort(key=lambda v: (v[0] is not None, v[0] or v[1], *v[1:4]))
    return cases


def as_text(value):
    return ("false", "true")[value] if isinstance(value, bool) else str(value)


def plain_values(value, path="", element=(), name=""):
    if isinstance(value, dict):
        for key, inner in value.items():
            yield from plain_values(inner, f"{path}.{key}" if path else key, element, key)
    elif isinstance(value, list) and any(isinstance(v, dict) for v in value):
        seen = []
        for i, inner in enumerate(value):
            own = inner.get("eventID" if name == "reviewEvents" else "id") if inner else None
            label = f"#{i}" if own is None or own in seen else own
            seen.append(own)
            yield from plain_values(inner, path + "[]", (*element, label))
    elif isinstance(value, list) and value:
        yield (path + "[]", "/".join(element)), json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    elif value is not None and value != []:
        yield (path, "/".join(element)), as_text(value)


@pytest.mark.parametrize("folder", ["tables_small", "tables_odd"])
def test_change_log_matches_a_plain_comparison(spark, folder, request):
    folder = request.getfixturevalue(folder)
    want = Counter()
    for reference, rows in versions(exact_documents(folder)).items():
        for (*_, before), (_, _, file_id, i, after) in zip(rows, rows[1:]):
            old, new = dict(plain_values(before)), dict(plain_values(after))
            want.update((reference, file_id, i, *place, old.get(place), new.get(place))
                        for place in old.keys() | new.keys() if old.get(place) != new.get(place))
    assert want and Counter(map(tuple, changes.case_change_log(spark, folder).collect())) == want


def pair(spark, old, new):
    rows = [("C1", 2, 0, new, old, 0)]
    table = spark.createDataFrame(rows, "case_reference string, file_id long, doc_index int, source string, prev_source string, prev_doc_index int")
    return {(r.path, r.element, r.old_value, r.new_value) for r in changes.changed_values(table).collect()}


def test_changes_of_elements_without_ids_and_of_written_forms(spark):
    assert pair(spark, '{"a": [{"id": 1, "x": 1.50}, {"id": 1, "x": 2}, {"x": null}, null], "n": 1e2, "p": ["é", "b"], "e": {}}',
                '{"a": [{"id": 2, "x": "q"}, {"id": 1, "x": 1.5}, {"id": null, "x": true}], "n": "1e2", "p": [], "p2": [1.0, null]}') == {
        ("a[].x", "1", "1.50", "1.5"), ("a[].id", "#1", "1", None), ("a[].x", "#1", "2", None), ("a[].id", "2", None, "2"),
        ("a[].x", "2", None, "q"), ("a[].x", "#2", None, "true"), ("p[]", "", '["é","b"]', None), ("p2[]", "", None, "[1.0,null]")}


@pytest.mark.parametrize("folder", ["tables_small", "tables_odd"])
def test_event_state_matches_a_plain_search(spark, folder, request):
    folder = request.getfixturevalue(folder)
    cases, want = versions(documents(folder)), set()
    for row in pq.read_table(f"{folder}/case_events.parquet").to_pylist():
        if (message := payload_object(row["payload"])) is None:
            continue
        reference, created = text(message.get("caseReferenceNumber")), parse_ts(message.get("createDate"))
        state = (None,) * 5
        for version_ts, _, file_id, i, doc in cases.get(reference, ()) if created else ():
            if version_ts and version_ts <= created:
                state = (file_id, i, text(get(doc, "data", "reviewCase", "caseStatus")), version_ts, int((created - version_ts).total_seconds()))
        want.add((row["msg_offset"], reference, created, *state))
    got = changes.event_case_state(spark, folder).collect()
    assert any(w[3] for w in want) and len(got) == len(want) and set(map(tuple, got)) == want


def test_state_of_a_case_with_nearly_all_rows(spark):
    """One case has 3,000 events and versions over many slices; every fifth event falls on a version's own second."""
    day = "timestamp_ntz'2026-01-01 00:00:00'"
    events = spark.range(3000).selectExpr("id as msg_offset", "if(id % 50 = 0, 'C2', 'C1') as case_reference",
                                          f"{day} + make_dt_interval(0, 0, 0, id) as created_at")
    versions_of_cases = spark.range(600).selectExpr(
        "'C1' as case_reference", f"{day} + make_dt_interval(0, 0, 0, 5 * id + 1) as version_ts", f"{day} as landed_at",
        "id as file_id", "0 as doc_index", "'OPEN' as case_status")
    got = {r.msg_offset: r.version and r.version.file_id for r in changes.in_force(events, versions_of_cases).collect()}
    assert got == {i: None if i % 50 == 0 or i < 1 else (i - 1) // 5 for i in range(3000)}
