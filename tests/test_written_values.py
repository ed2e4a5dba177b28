"""Values keep their written form, and schemas list every field; all documents are made up for the test."""

import json

from pyspark.sql import functions as F


def landed(spark, folder, *texts):
    rows = [(i, f"landing/2026/01/01/{i}.json", bytearray(t.encode())) for i, t in enumerate(texts)]
    (spark.createDataFrame(rows, "file_id long, file_path string, raw_bytes binary")
     .withColumn("landed_at", F.lit("2026-01-01").cast("timestamp_ntz")).write.parquet(f"{folder}/case_files.parquet"))
    return str(folder)


def test_fields_that_rarely_hold_numbers_keep_their_written_form(spark):
    from pyspark.sql import functions as F
    from pyspark.sql.types import ArrayType, StructType

    from docflat.sources.landing import parse_json, valid_text

    # Made-up values: words, numbers in several forms, and numbers inside records and arrays that are read as text.
    values = ['"OPEN"', '"2026-01-02 03:04:05"', "12.50", "-0.10", "1e2", "1E400", "-1e400", "7", "null", "true", '"12.50"', '{"a": 12.50}', "[1, 2.50]",
              '["x", {"b": [-3.10]}]', '"a \\" 1.50"']
    texts = [f'[{{"s": {v}, "other": 9.90}}, {{"s": "x"}}]' for v in values] + ['{"s": 1.50}', "{", "", " \n", "[]", "null", "[1.50]"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    dtype = ArrayType(StructType().add("s", "string"))
    got = rows.select("text", parse_json(F.col("text"), dtype).alias("slow"), parse_json(F.col("text"), dtype, rarely_numbers=True).alias("fast"),
                      valid_text(F.col("text")).alias("valid")).collect()
    assert [r.fast for r in got] == [r.slow for r in got]
    assert [r.fast[0].s for r in got[2:5]] == ["12.50", "-0.10", "1e2"]
    assert [r.text for r in got if not r.valid] == ["{", "", " \n", "null", "[1.50]"]
