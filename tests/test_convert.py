"""The conversion as a submitted program and its rules for schemas; all documents are made up for the test."""

import os
import subprocess
import sys
from pathlib import Path

import pyspark
import pytest

import docflat
from docflat.operators.files import lies_inside

SCRIPT = Path(docflat.__file__).parent / "run_convert.py"
# A raw tab inside a text, as some uploads have it; compacting deletes it.
FILES = {"a.json": '{"data": {"risks": [{"id": 1, "result": "HI\tGH"}, {"id": 2}],\n "kybs": [{"id": 5, "financialEEEW": [{"id": 6}]}]}}',
         "b.json": '[{"data": {"risks": [{"id": 3, "score": 1.50}]}}, {"data": {}}]', "notes.txt": "no case", "c.json": "{cut off"}


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    for name, text in FILES.items():
        (folder / name).write_text(text)
    return folder


@pytest.mark.parametrize("path, folder, inside", [
    ("/a/b/c", "/a/b", True), ("/a/b", "/a/b/", True), ("/a/bc", "/a/b", False), ("file:/a/b/c", "/a/b", True), ("/a/x/../b/c", "file:///a/b", True),
    ("/a/b/../c", "/a/b", False), ("hdfs://n/a//b", "hdfs://n/a", True), ("hdfs://m/a/b", "hdfs://n/a", False), ("hdfs://n/a/b", "/a", False)])
def test_paths_inside_folders(path, folder, inside):
    assert lies_inside(path, folder) is inside
