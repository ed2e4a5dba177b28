"""Landed case files and the documents they hold.

A landed file is a row ``(file_id, file_path, landed_at, raw_bytes)``: either
a row of the landing table or a file found by :func:`read_landing_folder`.
The pipeline here stays on the JVM:

1. the *document-file* rule: the last path segment ends in ``.json`` and
   does not start with ``_`` or ``.``;
2. the *file text*: bytes minus one leading UTF-8 byte-order mark, decoded
   as UTF-8 (``is_valid_utf8`` rejects anything else);
3. *validity*: the text, white space aside, is exactly one JSON value that
   is an object or an array of objects, read strictly (no single quotes, no
   NaN, no raw control characters inside strings).  ``from_json`` with an
   empty record schema checks the first value strictly; two
   ``json_array_length`` probes prove nothing follows it;
4. *documents*: ``from_json`` with the (optionally pruned) declared layout,
   an object root wrapped as a one-element array, then ``posexplode`` so
   each document keeps its ``doc_index``.

A multi-line JSON file is never split, so one file is one task's unit of
work; the landing table is read in parallel by row groups.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, FractionalType, StructType

from docflat.functions.columns import case_reference, parse_time
from docflat.sources.layout import CASE_DOCUMENT, prune

# Reader options that make Spark's JSON parser follow RFC 8259.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
    "allowNumericLeadingZeros": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "mode": "PERMISSIVE",
}

BOM_HEX = "EFBBBF"
JSON_SPACE_ONLY = r"^[ \t\r\n]*$"
LANDING_COLUMNS = ["file_id", "file_path", "landed_at", "raw_bytes"]


def read_landing_table(spark: SparkSession, path: str) -> DataFrame:
    """The landing table: one row per landed file with its raw bytes."""
    return spark.read.parquet(path)


def read_landing_folder(spark: SparkSession, folder: str, pattern: str | None = "*.json",
                        recursive: bool = True, include_empty: bool = False) -> DataFrame:
    """Files under ``folder`` as landed-file rows, read in parallel by Spark.

    ``file_id`` is a stable hash of the path, ``landed_at`` the modification
    time.  ``pattern`` is a glob on file names; names starting with ``_`` or
    ``.`` are never listed, as with every Spark file source.  Spark's file
    scans skip zero-byte files; ``include_empty`` adds them back from the
    listing Spark already holds, as rows with empty bytes and no landing
    time, so a validation report covers every file.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    raw = reader.load(folder)
    files = raw.select(
        F.xxhash64("path").alias("file_id"),
        F.col("path").alias("file_path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        F.col("content").alias("raw_bytes"),
    )
    if not include_empty:
        return files
    # The listing spells local paths file:///x where the scan spells them file:/x.
    def same(c):
        return F.regexp_replace(c, r"^file:/+", "file:/")

    listed = spark.createDataFrame([(p,) for p in raw.inputFiles()], "path string").select(same(F.col("path")).alias("path"))
    empty = listed.join(files.select(F.col("file_path").alias("path")), "path", "left_anti").select(
        F.xxhash64("path").alias("file_id"), F.col("path").alias("file_path"),
        F.lit(None).cast("timestamp_ntz").alias("landed_at"), F.lit(bytearray()).cast("binary").alias("raw_bytes"))
    return files.unionByName(empty)


def file_name(path: Column | str = "file_path") -> Column:
    """Last segment of a slash-separated path."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"([^/]*)$", 1)


def is_document_file(path: Column | str = "file_path") -> Column:
    """A ``.json`` name that does not start with ``_`` or ``.``."""
    name = file_name(path)
    return name.endswith(".json") & ~name.startswith("_") & ~name.startswith(".")


def has_bom(raw: Column | str = "raw_bytes") -> Column:
    r = F.col(raw) if isinstance(raw, str) else raw
    return F.coalesce(F.hex(F.substring(r, 1, 3)) == F.lit(BOM_HEX), F.lit(False))


def file_text(raw: Column | str = "raw_bytes") -> Column:
    """Bytes minus one leading byte-order mark, as a string (not yet checked for UTF-8)."""
    r = F.col(raw) if isinstance(raw, str) else raw
    body = F.when(has_bom(r), F.call_function("substring", r, F.lit(4))).otherwise(r)
    return body.cast("string")


def single_json_value(text: Column) -> Column:
    """True when the text holds one JSON value and nothing after it but white space.

    ``json_array_length`` stops at the bracket that closes the array, so
    ``[text]`` must hold exactly one element and ``[text,0]`` exactly two;
    together they rule out a second root, a trailing comma-separated value
    and a stray closing bracket.
    """
    one = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    two = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return F.coalesce((one == 1) & (two == 2), F.lit(False))


def strict_roots(text: Column) -> Column:
    """The root as an array of empty records (object root wrapped), or null when not strict JSON
    or not an object / array of objects."""
    return F.from_json(text, ArrayType(StructType([]), True), STRICT_JSON)


def compacted(text: Column) -> Column:
    """The text with every tab, CR and LF deleted, wherever it stands (inside strings too)."""
    return F.regexp_replace(text, "[\t\r\n]", "")


def with_validity(files: DataFrame, text_col: str = "text", compact: bool = False) -> DataFrame:
    """Add ``has_bom``, ``text``, ``utf8_ok``, ``blank``, ``valid`` and ``n_docs``.

    Only document files count; other rows get ``valid`` false.  With
    ``compact`` the text is first compacted to one line (see
    :func:`compacted`), so a raw tab inside a string no longer makes the
    file invalid.
    """
    text0 = file_text("raw_bytes")
    df = files.withColumn("has_bom", has_bom("raw_bytes")).withColumn(
        text_col, compacted(text0) if compact else text0)
    text = F.col(text_col)
    roots = strict_roots(text)
    return (
        df.withColumn("is_document_file", is_document_file("file_path"))
        .withColumn("utf8_ok", F.is_valid_utf8(text))
        .withColumn("blank", F.coalesce(text.rlike(JSON_SPACE_ONLY), F.lit(True)))
        .withColumn(
            "valid",
            F.col("is_document_file") & F.col("utf8_ok") & ~F.col("blank")
            & roots.isNotNull() & ~F.exists(roots, lambda x: x.isNull()) & single_json_value(text),
        )
        .withColumn("n_docs", F.when(F.col("valid"), F.size(roots)).cast("int"))
    )


def valid_texts(files: DataFrame, compact: bool = False) -> DataFrame:
    """Valid document files with their text: ``file_id, file_path, landed_at, text``."""
    keep = [c for c in ("file_id", "file_path", "landed_at") if c in files.columns]
    checked = with_validity(files.where(is_document_file("file_path")), compact=compact)
    return checked.where("valid").select(*keep, "text")


def valid_text(text: Column) -> Column:
    """True when a decoded file text is valid UTF-8, not blank, and one strict object or array of objects."""
    # A blank text has no roots, so it needs no test of its own.
    roots = strict_roots(text)
    return (F.coalesce(F.is_valid_utf8(text), F.lit(False)) & roots.isNotNull() & ~F.exists(roots, lambda x: x.isNull()) & single_json_value(text))


# Everything up to a number with a fraction or an exponent: other characters, whole strings, and integers.
_NUMBER_AS_WRITTEN = (r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-?[0-9]++(?![.eE0-9]))*+)'
                      r'(-?[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)')
# Found in every text with such a number outside its strings, and much faster to look for.
_MAYBE_FRACTION = r"[\[:,\s]-?[0-9]++[.eE]"
# Found in every parsed record, as JSON, in which a text field holds such a number.
_REWRITTEN_NUMBER = r'[\[:,\s"]-?(?:[0-9]++[.eE]|Infinity|NaN)'


def _has_fractions(dtype: DataType) -> bool:
    if isinstance(dtype, StructType):
        return any(_has_fractions(f.dataType) for f in dtype.fields)
    if isinstance(dtype, ArrayType):
        return _has_fractions(dtype.elementType)
    return isinstance(dtype, FractionalType)


def parse_json(text: Column, dtype: ArrayType | StructType, rarely_numbers: bool = False) -> Column:
    """A strict JSON text as ``dtype``; a number in a text field keeps its written form (``12.50``, ``1e2``).

    ``from_json`` would rewrite such a number as a double, so it is quoted first.  A type with
    fractional fields needs its numbers bare, so there text fields get the rewritten form.

    With ``rarely_numbers`` only texts whose parsed fields hold such a number are gone through for numbers and parsed
    again: much faster for a few fields that hold words, slower where scores or amounts are among them.
    """
    if rarely_numbers:
        plain = F.from_json(text, dtype, STRICT_JSON)
        return F.when(F.coalesce(F.to_json(plain).rlike(_REWRITTEN_NUMBER), F.lit(True)), parse_json(text, dtype)).otherwise(plain)
    if not _has_fractions(dtype):
        text = F.when(text.rlike(_MAYBE_FRACTION), F.regexp_replace(text, _NUMBER_AS_WRITTEN, '$1"$2"')).otherwise(text)
    return F.from_json(text, dtype, STRICT_JSON)


def explode_documents(texts: DataFrame, schema: StructType = CASE_DOCUMENT, text_col: str = "text",
                      check: bool = False, rarely_numbers: bool = False) -> DataFrame:
    """One row per document of each text: an object root gives doc_index 0, an array one per element.

    With ``check`` the validity test runs inside the generator (an invalid
    text yields no row) instead of as a filter, so it is evaluated where
    the parse is, after any exchange, rather than pushed below it.
    """
    parsed = parse_json(F.col(text_col), ArrayType(schema, True), rarely_numbers)
    if check:
        parsed = F.when(valid_text(F.col(text_col)), parsed)
    keep = [c for c in texts.columns if c != text_col]
    exploded = texts.select(*keep, F.posexplode(parsed).alias("doc_index", "doc"))
    return exploded.select(*keep, F.col("doc_index").cast("int").alias("doc_index"),
                           *[F.col("doc").getField(f.name).alias(f.name) for f in schema.fields])


def documents(files: DataFrame, fields: Iterable[str] | None = None,
              schema: StructType = CASE_DOCUMENT, rarely_numbers: bool = False) -> DataFrame:
    """Documents of the valid document files.

    Columns: ``file_id, file_path, landed_at, doc_index`` and the top-level
    members of the layout (``serviceHeader``, ``data``).  ``fields`` lists
    the dotted paths a query needs; the parse then skips everything else.
    ``rarely_numbers`` is that of :func:`parse_json`.
    """
    if fields is not None:
        schema = prune(schema, fields)
    keep = [c for c in ("file_id", "file_path", "landed_at") if c in files.columns]
    texts = files.where(is_document_file("file_path")).select(*keep, file_text("raw_bytes").alias("text"))
    return explode_documents(texts, schema, check=True, rarely_numbers=rarely_numbers)


def with_mode(files: DataFrame, docs: DataFrame, mode: str) -> DataFrame:
    """Apply a reader mode to documents parsed from ``files``.

    ``DROPMALFORMED`` leaves invalid files out; ``PERMISSIVE`` adds one row
    per invalid but readable (UTF-8, not blank) document file with its text
    in ``_corrupt_record`` and null document fields; ``FAILFAST`` raises
    when any document file is invalid, naming a few of them.
    """
    mode = mode.upper()
    if mode == "DROPMALFORMED":
        return docs
    checked = with_validity(files.where(is_document_file("file_path")))
    bad = checked.where(~F.col("valid"))
    if mode == "FAILFAST":
        sample = [r[0] for r in bad.select("file_path").limit(5).collect()]
        if sample:
            raise ValueError(f"malformed case files, for example {sample}")
        return docs
    if mode != "PERMISSIVE":
        raise ValueError(f"unknown mode {mode}")
    keep = [c for c in ("file_id", "file_path", "landed_at") if c in files.columns]
    corrupt = bad.where(F.col("utf8_ok") & ~F.col("blank")).select(
        *keep, F.lit(0).alias("doc_index"), *[F.lit(None).cast(docs.schema[f].dataType).alias(f)
                                              for f in docs.columns if f not in keep and f != "doc_index"],
        F.col("text").alias("_corrupt_record"))
    return docs.withColumn("_corrupt_record", F.lit(None).cast("string")).unionByName(corrupt)


def read_documents(spark: SparkSession, path: str, schema: StructType | None = CASE_DOCUMENT,
                   lines: bool = False, pattern: str | None = "*.json",
                   fields: Iterable[str] | None = None, mode: str = "DROPMALFORMED") -> DataFrame:
    """Documents of a folder (or one file) of JSON case files, read in parallel.

    Pretty-printed files are read whole, one landed file per row
    (``pattern`` filters names).  With ``lines`` every line of the text
    files under ``path`` is one JSON text (an object or an array of
    objects), so large staged files split across tasks; ``file_id`` is then
    a hash of the file path and the line, so equal lines of one file share
    it.  ``schema`` defaults to the declared layout; pass ``None`` to use
    the schema Spark infers over all the documents.
    """
    if lines:
        reader = spark.read.option("pathGlobFilter", pattern) if pattern else spark.read
        texts = reader.text(path).select(
            F.xxhash64(F.col("_metadata.file_path"), F.col("value")).alias("file_id"),
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
            F.col("value").alias("text"))
        if schema is None:
            from docflat.operators.schema import infer_schema

            schema = infer_schema(spark, texts.where(valid_text(F.col("text"))).select("text"))
        return explode_documents(texts, prune(schema, fields) if fields is not None else schema, check=True)
    files = read_landing_folder(spark, path, pattern)
    if schema is None:
        from docflat.operators.schema import infer_schema

        schema = infer_schema(spark, valid_texts(files).select("text"))
    return with_mode(files, documents(files, fields, schema), mode)


def with_case_keys(docs: DataFrame) -> DataFrame:
    """Add ``case_reference`` and ``version_ts`` (the case's update time as a timestamp)."""
    return docs.withColumn("case_reference", case_reference("data")).withColumn(
        "version_ts", parse_time(F.col("data.reviewCase.lastUpdateTimeStamp"))
    )


# Paths needed by with_case_keys; queries add them to their own field lists.
CASE_KEY_FIELDS = (
    "data.risks.caseReferenceNumber",
    "data.kyc.individuals.caseReferenceNumber",
    "data.reviewCase.lastUpdateTimeStamp",
)


# Reference SQL (DuckDB dialect, over the landing table as ``case_files``): a ``docs`` CTE with one
# row per document (file_id, doc_index, doc as JSON) of every valid document file.  Reference
# queries of single reports append their SELECT to it.
DOCUMENTS_REFERENCE_SQL = r"""
WITH named AS (
  SELECT file_id,
         CASE WHEN starts_with(hex(raw_bytes), 'EFBBBF') THEN unhex(substr(hex(raw_bytes), 7)) ELSE raw_bytes END AS body
  FROM case_files
  WHERE regexp_extract(file_path, '[^/]*$') LIKE '%.json'
    AND NOT starts_with(regexp_extract(file_path, '[^/]*$'), '_')
    AND NOT starts_with(regexp_extract(file_path, '[^/]*$'), '.')
),
roots AS (
  SELECT file_id, txt::JSON AS j
  FROM (SELECT file_id, try(decode(body)) AS txt FROM named)
  WHERE txt IS NOT NULL AND json_valid(txt)
),
docs AS (
  SELECT file_id, 0 AS doc_index, j AS doc FROM roots WHERE json_type(j) = 'OBJECT'
  UNION ALL
  SELECT file_id, CAST(k AS INTEGER) AS doc_index, json_extract(j, '$[' || k || ']') AS doc
  FROM (SELECT file_id, j, unnest(generate_series(0, CAST(json_array_length(j) AS BIGINT) - 1)) AS k
        FROM roots
        WHERE json_type(j) = 'ARRAY'
          AND len(list_filter(json_extract(j, '$[*]'), lambda x: json_type(x) <> 'OBJECT')) = 0)
)
"""
