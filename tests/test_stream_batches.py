"""What the streams hold for a micro-batch does not grow with the files and payloads in it."""

from datetime import datetime
from pathlib import Path

import pytest

from docflat.session import SHUFFLE_PARTITIONS, STATE_STORES
from docflat.streaming import feed, landing

NOON = datetime(2026, 3, 2, 12)


@pytest.fixture
def held(spark, monkeypatch):
    """The columns of each table that is persisted."""
    kind, found = type(spark.range(0)), []
    persist = kind.persist
    monkeypatch.setattr(kind, "persist", lambda df, *level: found.append(df.columns) or persist(df, *level))
    return found


def test_landed_files_are_not_held_between_writes(spark, tmp_path, held):
    # Made-up files: two documents, none, and one that is cut off.
    files = [(i, f"in/{i}.json", NOON, "sftp", bytearray(text)) for i, text in enumerate(
        [b'[{"data": {"risks": [{"caseReferenceNumber": "C1"}]}}, {}]', b"[]", b'{"data": '])]
    landing.ingest_batch(spark.createDataFrame(files, landing.LANDED_FILE), 0, str(tmp_path))
    docs = landing.ingested_documents(spark, str(tmp_path))
    assert {tuple(r) for r in docs.select("file_id", "doc_index", "case_reference", "n_risks").collect()} == {(0, 0, "C1", 1), (0, 1, None, 0)}
    assert [(r.file_id, r.reason) for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()] == [(2, "malformed")]
    assert held and not {"raw_bytes", "text"} & set(sum(held, []))


def test_payloads_are_not_held_between_writes(spark, tmp_path, held):
    payloads = ['{"eventType": "Alert", "eventID": 7}', None, "[1]"]
    batch = spark.createDataFrame([(i, 0, NOON, "k", text) for i, text in enumerate(payloads)], feed.FEED_ROW)
    feed.ingest_batch(batch, 0, str(tmp_path))
    assert [(r.msg_offset, r.event_id) for r in feed.ingested_events(spark, str(tmp_path)).collect()] == [(0, 7)]
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_path}/quarantine").select("msg_offset", "reason").collect()} == {
        (1, "tombstone"), (2, "not_json_object")}
    assert held and not {"payload", "m"} & set(sum(held, []))


def test_a_stream_has_no_more_state_stores_than_its_cores_need(spark, tmp_path):
    source, out, saved = (str(tmp_path / name) for name in ("source", "out", "saved"))
    spark.createDataFrame([(1, 0, NOON, "k", '{"eventType": "Alert", "createDate": "2026-03-02 10:00:00"}')], feed.FEED_ROW).write.parquet(source)
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, "100")
    try:
        feed.start_window_counts(spark, source, out, saved).awaitTermination()
        assert spark.conf.get(SHUFFLE_PARTITIONS) == "100"
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)
    assert len([p for p in Path(saved, "state", "0").iterdir() if p.name.isdigit()]) == STATE_STORES
    assert [r.n_events for r in feed.window_counts(spark, out, saved).collect()] == [1]
