"""Validity, statuses and document parsing of landed files, on small made-up files."""

from datetime import datetime

from pyspark.sql import functions as F
from docflat.sources.landing import documents

# Made-up landed files covering each way a file can be good or bad.
DOC = '{"serviceHeader": {"identifier": "h1"}, "data": {"risks": [{"id": 1, "caseReferenceNumber": "CRX1", "score": 12.5}]}}'
FILES = [
    (1, "landing/2026/01/01/a.json", DOC.encode()),
    (2, "landing/2026/01/01/b.json", b"\xef\xbb\xbf" + DOC.replace(", ", ",\r\n\t").encode()),
    (3, "landing/2026/01/01/c.json", (DOC + "\n" + DOC).encode()),
    (4, "landing/2026/01/01/d.json", DOC[:40].encode()),
    (5, "landing/2026/01/01/e.json", b""),
    (6, "landing/2026/01/01/f.json", '{"data": {"reviewCase": {"rmName": "José"}}}'.encode("latin-1")),
    (7, "landing/2026/01/01/g.json", ("[" + DOC + "," + DOC + "]").encode()),
    (8, "landing/2026/01/01/h.json", b'{"data": {"reviewCase": {"rmName": "a\tb"}}}'),
    (9, "landing/2026/01/01/i.txt", b"operator note"),
    (10, "landing/2026/01/01/_manifest.json", b'{"files": 3}'),
    (11, "landing/2026/01/01/j.json", b"[1, 2]"),
    (12, "landing/2026/01/01/k.json", b" \n\t "),
    (13, "landing/2026/01/01/l.json", (DOC + "]").encode()),
    (14, "landing/2026/01/01/m.json", (DOC + ", " + DOC).encode()),
    (15, "landing/2026/01/01/n.json", b"[]"),
    (16, "landing/2026/01/01/o.json", b"{'a': 1}"),
    (17, "landing/2026/01/01/p.json", b'{"a": NaN}'),
    (18, "landing/2026/01/01/q.json", b'[{"a": 1}, null]'),
]


def landed_files(spark):
    rows = [(i, p, datetime(2026, 1, 1, 0, 0, i), b) for i, p, b in FILES]
    return spark.createDataFrame(rows, "file_id long, file_path string, landed_at timestamp_ntz, raw_bytes binary")


def test_documents_of_valid_files(spark):
    docs = documents(landed_files(spark)).select("file_id", "doc_index", "serviceHeader.identifier").collect()
    keys = sorted((r.file_id, r.doc_index) for r in docs)
    assert keys == [(1, 0), (2, 0), (7, 0), (7, 1)]
    assert {r.identifier for r in docs} == {"h1"}


def test_number_in_text_field_keeps_written_form(spark):
    docs = documents(landed_files(spark), ["data.risks"]).where("file_id = 1")
    assert docs.select(F.col("data.risks")[0]["score"]).first()[0] == "12.5"


def test_validity_does_not_depend_on_the_fields_read(spark):
    # A raw tab inside a string that the pruned schema reads must still make the file invalid.
    narrow = documents(landed_files(spark), ["data.reviewCase.rmName"]).select("file_id").distinct().collect()
    wide = documents(landed_files(spark), ["serviceHeader.identifier"]).select("file_id").distinct().collect()
    assert sorted(r.file_id for r in narrow) == sorted(r.file_id for r in wide) == [1, 2, 7]


def test_read_documents_from_a_folder(spark, tmp_path):
    from docflat.sources.landing import read_documents

    for file_id, path, raw in FILES:
        (tmp_path / path.rsplit("/", 1)[-1]).write_bytes(raw)
    docs = read_documents(spark, str(tmp_path), fields=["serviceHeader.identifier"])
    assert docs.count() == 4
    inferred = read_documents(spark, str(tmp_path), schema=None)
    assert "serviceHeader" in inferred.columns and inferred.count() == 4
    lines = tmp_path / "lines"
    lines.mkdir()
    (lines / "staged.json").write_text(DOC + "\n" + "[" + DOC + "," + DOC + "]\n" + '{"broken": \n')
    assert read_documents(spark, str(lines), lines=True).count() == 3


def test_reader_modes(spark, tmp_path):
    import pytest

    from docflat.sources.landing import read_documents

    for file_id, path, raw in FILES:
        (tmp_path / path.rsplit("/", 1)[-1]).write_bytes(raw)
    kept = read_documents(spark, str(tmp_path), fields=["serviceHeader.identifier"], mode="PERMISSIVE").collect()
    good = [r for r in kept if r._corrupt_record is None]
    bad = [r for r in kept if r._corrupt_record is not None]
    assert len(good) == 4
    # c, d, h, j, l, m, o, p, q: readable but invalid; e (empty), f (Latin-1) and k (blank) are not readable.
    assert len(bad) == 9 and all(r.serviceHeader is None and r.doc_index == 0 for r in bad)
    with pytest.raises(ValueError):
        read_documents(spark, str(tmp_path), mode="FAILFAST")
