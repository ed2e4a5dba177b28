"""Nested-data operators and the CSV sink on small made-up rows."""

from pyspark.sql import functions as F

from docflat.operators.nested import flatten, unique_names, unnest, unnest_chain

ROWS = [
    (1, [{"a": 1, "kids": [{"k": "x"}, {"k": "y"}], "sibs": [1, 2, 3]}, {"a": 2, "kids": [], "sibs": [4]}]),
    (2, None),
    (3, []),
    (4, [None]),
    (5, [{"a": 5, "kids": None, "sibs": [7, 8]}]),
]
SCHEMA = "id int, items array<struct<a:int, kids:array<struct<k:string>>, sibs:array<int>>>"


def test_inner_and_outer_cardinalities(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert unnest(df, "items", keep=["id"]).count() == 4  # null element still gives a row
    assert unnest(df, "items", keep=["id"], outer=True).count() == 6
    chain = unnest_chain(df, [("i", "items"), ("k", "i.kids")], keep=["id"])
    assert chain.count() == 2
    outer = unnest_chain(df, [("i", "items"), ("k", "i.kids")], keep=["id"], outer=True)
    assert outer.count() == sum(max(1, sum(max(1, len((it or {}).get("kids") or [])) for it in (items or [None])))
                                for _, items in ROWS)


def test_siblings_multiply(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    rows = unnest_chain(df, [("i", "items"), ("k", "i.kids"), ("s", "i.sibs")], keep=["id"])
    assert rows.count() == 2 * 3


def test_unique_names():
    names = unique_names([("a", "id"), ("b", "id"), ("b", "c", "ID"), ("x",), ("y", "x")])
    assert len({n.lower() for n in names}) == len(names)
    assert names[3] == "x" or names[3].endswith("x")


def test_flatten_names_unique(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    flat = flatten(df, explode=["items", "items.kids"], outer=True)
    assert len({c.lower() for c in flat.columns}) == len(flat.columns)
    assert flat.count() == 7  # 3 + 1 + 1 + 1 + 1: every parent keeps at least one row


def test_ordered_within_matches_window_on_a_hot_group(spark):
    from pyspark.sql import Window

    from docflat.operators.ordering import ordered_within

    # Made-up rows: group "hot" holds most rows so it spans many range partitions.
    rows = [("hot" if i % 10 else f"g{i % 7}", i, None if i % 13 == 0 else i * 2, f"s{i}") for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, k int, ts int, s string")
    got = ordered_within(df, "g", ["ts", "k"], lag=["s", "ts"], lead=["ts"], max_before=["k"], partitions=16)
    w = Window.partitionBy("g").orderBy(F.col("ts").asc_nulls_first(), "k")
    want = df.select("*", F.row_number().over(w).alias("position"),
                     F.count(F.lit(1)).over(Window.partitionBy("g")).cast("int").alias("group_size"),
                     F.lag("s").over(w).alias("prev_s"), F.lag("ts").over(w).alias("prev_ts"),
                     F.lead("ts").over(w).alias("next_ts"),
                     F.max("k").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("max_before_k"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))
