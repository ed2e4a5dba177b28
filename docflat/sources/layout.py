"""Declared layout of a case document.

A case document is one root object with two members, ``serviceHeader`` and
``data``.  The layout below is the schema the readers pin so that no
inference pass is needed and so that a field absent from every document of a
batch still reads as null instead of failing analysis.

Ids (``id``, ``eventID``, ``partyId``) are JSON integers and read as bigint,
the flags listed as booleans read as boolean, string lists as
``array<string>``, records as structs, arrays of records as arrays of
structs, and every other leaf as text.  A JSON number that lands in a text
field keeps its written form.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
BIGINT = LongType()
BOOL = BooleanType()
TEXT_LIST = ArrayType(StringType())


def _record(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


def _texts(*names: str) -> list[tuple[str, DataType]]:
    return [(name, TEXT) for name in names]


def _flags(*names: str) -> list[tuple[str, DataType]]:
    return [(name, BOOL) for name in names]


def _records(record: StructType) -> ArrayType:
    return ArrayType(record, True)


# The two audit fields that nearly every record carries.
AUDIT = _texts("lastUpdateUser", "lastUpdateTimeStamp")

EXCEPTION = _record(("id", BIGINT), *_texts("code", "caseReferenceNumber", "details"), *AUDIT)

REVIEW_DETAIL = _record(
    ("id", BIGINT),
    ("caseReferenceNumber", TEXT),
    ("party", TEXT),
    ("partyId", BIGINT),
    *_texts("oldData", "newData"),
    *AUDIT,
)

REVIEW_EVENT = _record(
    ("eventID", BIGINT),
    *_texts(
        "caseReferenceNumber", "createDate", "alertDate", "eventType", "eventSubType",
        "alertCategory", "alertSourceSystem", "addressChangeType", "eventDescription",
        "initiatorName", "lastUpdateUser", "lastUpdateTime", "freeForm",
    ),
    ("details", _records(REVIEW_DETAIL)),
)

REVIEW_CASE = _record(
    *_texts(
        "division", "bin", "portfolioCode", "caseStatus", "rmName", "caseSubmitDate",
        "staffStartDate", "retentionCode", "reviewOriginSystem", "keyStage", "populationGroup",
    ),
    ("existingRiskRate", BOOL),
    *AUDIT,
    *_texts(
        "caseDecision", "caseCompletionDate", "reasonForDecision", "resolveOnshoreExcp",
        "nextAnnualReviewDT", "accountOpenDate", "staffSubmitDate", "currencyAccount",
        "isSwitchRequired", "sourceRefNum", "existingPep", "transactionReviewComplete",
        "archivalDateTime", "preferredOnlineAccess", "appendReviewEvents",
    ),
    ("reviewEvents", _records(REVIEW_EVENT)),
)

INDIVIDUAL_ADDRESS = _record(
    ("id", BIGINT),
    *_texts("line1", "line2", "line3", "line4", "country", "postCode", "addrMovedDate"),
    *AUDIT,
)

INDIVIDUAL = _record(
    ("id", BIGINT),
    *_texts(
        "caseReferenceNumber", "partyName", "title", "firstName", "middleName", "surname",
        "fullName", "birthDate", "persona", "email", "countryCode", "contactMobile", "ekycFlag",
        "gender", "countryOfBirth", "nationality", "financialOwnership", "votingOwnership",
        "memorableWord", "portfolioCode", "franchise",
    ),
    ("fromBureau", BOOL),
    ("positions", TEXT_LIST),
    ("bin", TEXT),
    *_flags(
        "isPointOfContact", "notLinked", "registeredTaxOutsideUk", "signMoreThan50K",
        "personalAccount", "pepMMerApplied", "vMMerApplied",
    ),
    *AUDIT,
    ("exceptions", _records(EXCEPTION)),
    ("presentPreviousAddresses", _records(INDIVIDUAL_ADDRESS)),
)

COMPANY_ADDRESS = _record(
    ("id", BIGINT),
    *_texts("line1", "line2", "line3", "line4", "country", "postCode"),
    *AUDIT,
)

COMPANY = _record(
    ("id", BIGINT),
    *_texts(
        "partyName", "caseReferenceNumber", "persona", "tradeStartDate", "countryOfIncorporation",
        "ekycFlag", "financialOwnership", "portfolioCode", "franchise", "bin",
    ),
    *_flags("taxOutsideUk", "notLinked", "fromBureau"),
    ("positions", TEXT_LIST),
    ("presentPreviousAddresses", TEXT_LIST),
    *AUDIT,
    ("tradingAddress", COMPANY_ADDRESS),
    ("exceptions", _records(EXCEPTION)),
)

KYB_ADDRESS = _record(("id", BIGINT), *_texts("line1", "line2", "country", "postCode"), *AUDIT)

TRADING_QUESTION = _record(
    ("id", BIGINT),
    *_texts("caseReferenceNumber", "questionId", "questionText", "questionType"),
    ("questionResponse", BOOL),
    *AUDIT,
)

TRADING_ACTIVITY = _record(
    ("id", BIGINT),
    *_texts(
        "caseReferenceNumber", "tradingActivity", "boeCode", "sicCode", "sic2007Code",
        "tradingActivityOrder",
    ),
    *AUDIT,
    ("details", _records(TRADING_QUESTION)),
)

KYB = _record(
    ("id", BIGINT),
    *_texts(
        "partyName", "partySubType", "caseReferenceNumber", "tradeStartDate", "numberOfEmployees",
        "reviewCrn", "correspondenceAddressChoice", "annualTurnOver", "pastAccountTurnover", "bin",
        "persona", "portfolioCode", "franchise",
    ),
    *_flags(
        "trustClassOfBeneficiaries", "registeredForTaxNonUk", "financialMovement",
        "internationalPayment", "registeredInUk", "isCharity", "tradingAddressSameAsRegional",
        "haveOtherTradeName", "correspondenceAddressSame", "currencyAccountFlag",
    ),
    ("products", TEXT_LIST),
    ("declarations", TEXT_LIST),
    ("injectionsOfFunds", TEXT_LIST),
    ("internationalTrades", TEXT_LIST),
    *AUDIT,
    ("registrationAddress", KYB_ADDRESS),
    ("tradingAddress", KYB_ADDRESS),
    ("correspondenceAddress", KYB_ADDRESS),
    ("bureauRegistrationAddress", KYB_ADDRESS),
    ("tradingActivities", _records(TRADING_ACTIVITY)),
    ("financialEEEW", _records(_record(("id", BIGINT), *_texts("caseReferenceNumber", "paymentType"), *AUDIT))),
    (
        "freeForm",
        _records(_record(
            ("id", BIGINT),
            *_texts("kybTradeId", "caseReferenceNumber", "userInput", "freeFormType", "freeFormSubType"),
            *AUDIT,
        )),
    ),
    (
        "genericDetails",
        _records(_record(
            ("id", BIGINT),
            *_texts("caseReferenceNumber", "serviceType", "serviceTrigger", "fieldName", "fieldValue", "logicalKey"),
            *AUDIT,
        )),
    ),
    ("taxDetails", _records(_record(("id", BIGINT), *_texts("location", "tin"), *AUDIT))),
)

RISK = _record(
    ("id", BIGINT),
    *_texts("caseReferenceNumber", "category", "score", "result", "ruleId"),
    *AUDIT,
)

SERVICE_HEADER = _record(*_texts("brand", "identifier", "userId", "dataSource"))

CASE_DOCUMENT = _record(
    ("serviceHeader", SERVICE_HEADER),
    (
        "data",
        _record(
            ("reviewCase", REVIEW_CASE),
            ("kyc", _record(("individuals", _records(INDIVIDUAL)), ("companies", _records(COMPANY)))),
            ("kybs", _records(KYB)),
            ("risks", _records(RISK)),
        ),
    ),
)


def element_record(dtype: DataType) -> StructType | None:
    """The record type under a struct or an array of structs, else None."""
    if isinstance(dtype, ArrayType):
        dtype = dtype.elementType
    return dtype if isinstance(dtype, StructType) else None


def prune(schema: StructType, paths: Iterable[str]) -> StructType:
    """Cut ``schema`` down to the given dotted paths.

    A path names a field at any depth; arrays of records are stepped through
    transparently, so ``data.risks.score`` keeps only ``score`` inside each
    risk.  Naming a record keeps all of it.  Parsing with the pruned schema
    skips the unneeded subtrees instead of materialising them.
    """
    tree: dict = {}
    for path in paths:
        node = tree
        parts = path.split(".")
        for i, part in enumerate(parts):
            if node is None:
                break
            if i == len(parts) - 1:
                node[part] = None
            else:
                node = node.setdefault(part, {})
    return _prune(schema, tree)


def _prune(schema: StructType, tree: dict) -> StructType:
    fields = []
    for field in schema.fields:
        if field.name not in tree:
            continue
        sub = tree[field.name]
        record = element_record(field.dataType)
        if sub is None or record is None:
            fields.append(field)
            continue
        inner = _prune(record, sub)
        if isinstance(field.dataType, ArrayType):
            fields.append(StructField(field.name, ArrayType(inner, True), True))
        else:
            fields.append(StructField(field.name, inner, True))
    return StructType(fields)


def declared_types(schema: StructType = CASE_DOCUMENT) -> list[tuple[str, str]]:
    """(path, type) rows of the declared layout, in the path notation of schema reports."""
    from docflat.operators.schema import schema_rows

    return [(path, dtype) for path, dtype, _ in schema_rows(schema)]
