"""Golden shapes, equivalences, properties and plans of the flattening operators."""

import json
from collections import Counter
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from docflat.operators.nested import unique_names, unnest, unnest_chain


def golden_document() -> dict:
    """A made-up case document with the array sizes of the original sample."""
    audit = {"lastUpdateUser": "U1", "lastUpdateTimeStamp": "2026-01-02 03:04:05"}

    def exc(n):
        return [{"id": n * 10 + k, "code": "PEP_MATCH", **audit} for k in range(n)]

    def addr(n):
        return [{"id": n * 100 + k, "line1": "1 Road", **audit} for k in range(n)]

    return {
        "serviceHeader": {"brand": "Made-up Bank", "identifier": "x1"},
        "data": {
            "reviewCase": {"caseStatus": "OPEN", **audit, "reviewEvents": [
                {"eventID": 1, "details": []},
                {"eventID": 2, "details": [{"id": 21, "partyId": 7, **audit}]},
                {"eventID": 3, "details": [{"id": 31, "partyId": 8, **audit}]},
            ]},
            "kyc": {
                "individuals": [
                    {"id": i, "exceptions": exc(e), "presentPreviousAddresses": addr(a), "positions": ["DIRECTOR"]}
                    for i, (e, a) in enumerate([(3, 1), (3, 1), (3, 4), (0, 1), (0, 1)], start=1)],
                "companies": [{"id": 9, "exceptions": exc(5), "tradingAddress": {"id": 90, "line1": "Unit 2"}}],
            },
            "kybs": [{"id": 11, "financialEEEW": [{"id": 111, "paymentType": "CARD"}],
                      "registrationAddress": {"id": 112, "country": "GB"}}],
            "risks": [{"id": 200 + k, "category": "PEP", "score": 10 * k, "result": "LOW"} for k in range(8)],
        },
    }


def landed(spark, payloads):
    rows = [(i, f"landing/2026/01/01/f{i}.json", datetime(2026, 1, 1), p) for i, p in enumerate(payloads, start=1)]
    return spark.createDataFrame(rows, "file_id long, file_path string, landed_at timestamp_ntz, raw_bytes binary")


sizes = st.lists(st.one_of(st.none(), st.lists(st.integers(0, 3), max_size=4)), min_size=1, max_size=6)


@settings(max_examples=15, deadline=None)
@given(sizes)
def test_unnest_cardinalities(spark, parents):
    # Each parent holds an optional list of children; each child holds that many grandchildren.
    rows = [(i, None if kids is None else [{"g": list(range(k))} for k in kids]) for i, kids in enumerate(parents)]
    df = spark.createDataFrame(rows, "id int, kids array<struct<g:array<int>>>")
    inner = sum(len(k) for k in parents if k)
    assert unnest(df, "kids", keep=["id"]).count() == inner
    assert unnest(df, "kids", keep=["id"], outer=True).count() == sum(max(1, len(k or [])) for k in parents)
    chained = unnest_chain(df, [("k", "kids"), ("g", "k.g")], keep=["id"]).count()
    assert chained == sum(sum(k) for k in parents if k)


@given(st.lists(st.lists(st.sampled_from(["a", "A", "id", "ID", "b", "x"]), min_size=1, max_size=4),
                min_size=1, max_size=8, unique_by=tuple))
def test_unique_names_property(paths):
    names = unique_names([tuple(p) for p in paths])
    assert len({n.lower() for n in names}) == len(names)
