"""A shareable copy of all documents without individuals' personal data.

A value becomes a keyed token (HMAC-SHA-256 of the field and the normalised value), so the same person has the same token in every document
and every run with the same secret, and nobody without the secret can check a guess.  The two
padded keys that HMAC derives from the secret reach the tasks as a one-row table, so neither plans nor logs show them.
"""

from __future__ import annotations

import hashlib
import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docflat.functions.columns import blank, norm
from docflat.plans.corpus import case_documents
from docflat.session import work_path

PERSONAL = ("partyName", "firstName", "middleName", "surname", "fullName", "birthDate", "email", "contactMobile", "memorableWord")
PERSONAL_ADDRESS = ("line1", "line2", "line3", "line4", "postCode")


def _keys(secret: str) -> tuple[bytearray, bytearray]:
    """The inner and outer key of HMAC-SHA-256."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    return bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key)


def token(name: str, value: Column) -> Column:
    """The token of a value of the field ``name``; null and blank values stay.  Needs the columns of the keys' table."""
    message = F.concat(F.lit(f"{name}\0"), norm(value)).cast("binary")
    inner = F.unhex(F.sha2(F.concat(F.col("_inner_key"), message), 256))
    return F.when(blank(value), value).otherwise(F.concat(F.lit("t-"), F.left(F.sha2(F.concat(F.col("_outer_key"), inner), 256), F.lit(32))))


def masked(docs: DataFrame, secret: str) -> DataFrame:
    """``docs`` with the personal fields of every individual replaced; all other values stay as they are."""
    if not secret:
        raise ValueError("masking needs a secret")

    def with_tokens(record: Column, names: tuple[str, ...]) -> Column:
        # Tokens come from the record as read: built on each other, the expressions would double with every field.
        return reduce(lambda changed, name: changed.withField(name, token(name, record.getField(name))), names, record)

    def individual(person: Column) -> Column:
        addresses = F.transform(person.getField("presentPreviousAddresses"), lambda a: with_tokens(a, PERSONAL_ADDRESS))
        return with_tokens(person, PERSONAL).withField("presentPreviousAddresses", addresses)

    keys = docs.sparkSession.createDataFrame([_keys(secret)], "_inner_key binary, _outer_key binary")
    people = F.transform("data.kyc.individuals", individual)
    data = F.col("data").withField("kyc", F.when(F.col("data.kyc").isNotNull(), F.col("data.kyc").withField("individuals", people)))
    return docs.crossJoin(F.broadcast(keys)).select(*(data.alias("data") if c == "data" else c for c in docs.columns))


def masked_document_export(spark: SparkSession, tables_dir: str, secret: str | None = None, path: str | None = None) -> DataFrame:
    """Write the masked documents as Parquet and return one row per individual of the copy.

    Without a ``secret`` one is made up and forgotten, so tokens are the same within this copy only.
    """
    path = path or work_path(spark, "masked-documents")
    masked(case_documents(spark, tables_dir, keys=False), secret or secrets.token_hex(32)).write.parquet(path)
    people = spark.read.parquet(path).select("file_id", "doc_index", F.posexplode("data.kyc.individuals").alias("position", "person"))
    return people.select("file_id", "doc_index", "position", F.col("person.id").alias("individual_id"), "person.nationality",
                         F.col("person.fullName").alias("full_name"), F.col("person.birthDate").alias("birth_date"), "person.email")
