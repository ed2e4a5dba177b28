"""Command for ``spark-submit``: convert case documents to CSV and show the first rows of every result.

    spark-submit docflat/run_convert.py INPUT SQL OUTPUT

``INPUT`` is one ``.json`` file, or a folder followed by ``*.json`` (quote it, so that the shell leaves it alone).
"""

from __future__ import annotations

import argparse
import sys
from pathlib import Path

if __name__ == "__main__":
    # The script's own folder is on the path, the package's parent is not.
    sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from pyspark.sql import SparkSession

from docflat.plans.convert import convert_and_show


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Convert JSON case documents to CSV by SQL and fixed extracts.")
    parser.add_argument("input", help="one .json file, or a folder followed by *.json")
    parser.add_argument("sql", help="query over target_table, which has one row per document")
    parser.add_argument("output", help="folder that gets Result/<run id>/")
    parser.add_argument("--run-id", help="name of the run's folder (default: the time in milliseconds)")
    parser.add_argument("--rows", type=int, default=20, help="rows shown of each result")
    options = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("convert case documents").getOrCreate()
    convert_and_show(spark, options.input, options.sql, options.output, options.run_id, options.rows)


if __name__ == "__main__":
    main()
