"""Linked tables, rebuilt documents and masked copies against plain Python over the same tables."""

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from docflat.plans import linked_tables, masking
from docflat.sources.landing import explode_documents
from docflat.sources.layout import CASE_DOCUMENT
from tests.reference import documents
from tests.test_case_changes import exact_documents


def plain_counts(folder):
    """{table: (rows, parents with rows)} of every array of records in the documents."""
    rows, parents = Counter(), Counter()

    def visit(value, path):
        for name, inner in (value or {}).items():
            at = f"{path}{name}"
            if isinstance(inner, dict):
                visit(inner, at + ".")
            elif isinstance(inner, list) and inner:
                rows[at + "[]"] += len(inner)
                parents[at + "[]"] += 1
                for element in inner:
                    if isinstance(element, dict):
                        visit(element, at + "[].")

    docs = documents(folder)
    for *_, doc in docs:
        visit(doc, "")
    return {"document": (len(docs), 0)} | {name: (n, parents[name]) for name, n in rows.items()}


def by_the_rules(value, dtype):
    """A value of a source document in the form that rebuilt documents have; None if nothing is left."""
    if hasattr(dtype, "fields"):
        left = {f.name: by_the_rules((value or {}).get(f.name), f.dataType) for f in sorted(dtype.fields, key=lambda f: f.name)}
        return {k: v for k, v in left.items() if v is not None} or None
    if hasattr(dtype, "elementType"):
        records = hasattr(dtype.elementType, "fields")
        return [by_the_rules(v, dtype.elementType) or {} if records else v for v in value or ()] or None
    if value is None or dtype.simpleString() == "boolean":
        return value
    return int(value) if dtype.simpleString() == "bigint" else str(value)


@pytest.mark.parametrize("folder", ["tables_small", "tables_odd"])
def test_linked_tables_hold_every_row_and_rebuild_every_document(spark, folder, request, tmp_path):
    folder, out = request.getfixturevalue(folder), str(tmp_path / "tables")
    got = {r.table_name: r for r in linked_tables.linked_table_export(spark, folder, out).collect()}
    want = plain_counts(folder)
    assert {name: (r.row_count, r.parent_count) for name, r in got.items()} == {name: want.get(name, (0, 0)) for name in got}
    assert got["document"].parent_table is None and got["data.kybs[].tradingActivities[].details[]"].parent_table == "data.kybs[].tradingActivities[]"
    assert len(got) == 1 + str(CASE_DOCUMENT.simpleString()).count("array<struct")

    rebuilt = linked_tables.document_rebuild_job(spark, folder, out, str(tmp_path / "lines")).collect()
    assert {(r.file_id, r.doc_index): r.document for r in rebuilt} == {
        (file_id, i): json.dumps(by_the_rules(doc, CASE_DOCUMENT) or {}, ensure_ascii=False, separators=(",", ":"))
        for file_id, i, _, doc in exact_documents(folder)}
    assert len(rebuilt) == spark.read.text(str(tmp_path / "lines")).count() == want["document"][0]


def case_documents(spark, *texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "file_id long, text string")
    return explode_documents(rows)


def test_odd_elements_survive_and_orphans_are_reported(spark, tmp_path):
    text = ('{"data": {"risks": [null, {}, {"id": 1, "score": 1.50, "result": " a\\"\\u0001\\n/é"}], "kybs": [], '
            '"kyc": {"individuals": [{"positions": ["x", null, "x"], "exceptions": [{}]}], "companies": null}}, "serviceHeader": {}}')
    out = str(tmp_path / "tables")
    linked_tables.write_linked_tables(case_documents(spark, text, "{}"), out)
    got = {r.file_id: r.document for r in linked_tables.rebuild(spark, out).collect()}
    assert got == {0: '{"data":{"kyc":{"individuals":[{"exceptions":[{}],"positions":["x",null,"x"]}]},'
                      '"risks":[{},{},{"id":1,"result":" a\\"\\u0001\\n/é","score":"1.50"}]}}', 1: "{}"}
    assert linked_tables.orphans(spark, out).isEmpty()
    lost = spark.read.parquet(f"{out}/data.risks").limit(1).withColumn("_parent_key", F.lit("9/0"))
    lost.write.mode("append").parquet(f"{out}/data.risks")
    assert [r.table_name for r in linked_tables.orphans(spark, out).collect()] == ["data.risks[]"]
    with pytest.raises(ValueError, match="parent row"):
        linked_tables.document_rebuild_job(spark, "", out)


def test_masked_copy(spark, tables_small, tmp_path):
    """Equal norms have equal tokens, in this copy and in another one; everything else is as in the documents."""
    first, again = str(tmp_path / "first"), str(tmp_path / "again")
    rows = masking.masked_document_export(spark, tables_small, "made-up secret", first).collect()
    assert Counter(map(tuple, rows)) == Counter(map(tuple, masking.masked_document_export(spark, tables_small, "made-up secret", again).collect()))
    originals = {(f, i, k): p or {} for f, i, _, doc in documents(tables_small)
                 for k, p in enumerate(((doc.get("data") or {}).get("kyc") or {}).get("individuals") or [])}
    assert len(rows) == len(originals)
    for column, name in (("full_name", "fullName"), ("birth_date", "birthDate"), ("email", "email")):
        tokens = defaultdict(set)
        for r in rows:
            value, token = originals[r.file_id, r.doc_index, r.position].get(name), r[column]
            if value is None or not value.strip():
                assert token == value
            else:
                assert token and token != value
                tokens[value.strip().upper()].add(token)
        assert all(len(t) == 1 for t in tokens.values()) and len({t for (t,) in tokens.values()}) == len(tokens)
    assert all(r.nationality == originals[r.file_id, r.doc_index, r.position].get("nationality") for r in rows)
    copy = spark.read.parquet(first)
    assert copy.schema["data"].dataType.names == CASE_DOCUMENT["data"].dataType.names
    people = copy.select(F.explode("data.kyc.individuals").alias("p")).select("p.surname", F.explode("p.presentPreviousAddresses").alias("a"))
    assert all(r.surname is None or r.surname.startswith("t-") or not r.surname.strip() for r in people.collect())
    assert all(r.a.line1 is None or r.a.line1.startswith("t-") or not r.a.line1.strip() for r in people.collect())


def test_tokens_are_keyed_and_the_secret_shows_in_no_plan(spark):
    docs = case_documents(spark, '{"data": {"kyc": {"individuals": [{"fullName": " ann ", "surname": "Ann", "title": "Ann"}, null]}}}', '{"data": {"kyc": null}}')
    one, two = (masking.masked(docs, secret) for secret in ("made-up secret", "x" * 100))
    people = [df.orderBy("file_id").collect() for df in (one, two)]
    a, b = (p[0].data.kyc.individuals[0] for p in people)
    assert a.title == b.title == "Ann" and len({a.fullName, b.fullName, a.surname, b.surname}) == 4
    assert people[0][0].data.kyc.individuals[1] is None and people[0][1].data.kyc is None
    plan = one._jdf.queryExecution().toString()
    assert "made-up" not in plan and bytes(masking._keys("made-up secret")[0]).hex().upper() not in plan.upper()

