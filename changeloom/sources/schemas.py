"""Declared schemas of the membership registry's change logs."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_BOOLEAN = BooleanType()
_INSTANT = TimestampType()


def _struct_fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


_LOG_FIELDS = _struct_fields(
    log_offset=_LONG, log_partition=_INT, logged_at=_INSTANT, record_key=_STRING
)
_HEADER_FIELDS = _struct_fields(
    tombstone=_BOOLEAN, op=_STRING, changed_at=_INSTANT, primary_keys=ArrayType(_STRING)
)

PERSON = _struct_fields(
    personid=_STRING,
    name=_STRING,
    gender=_STRING,
    birth_date=_INSTANT,
    email=_STRING,
    login_count=_INT,
    balance_cents=_LONG,
    height_m=_DOUBLE,
    active=_BOOLEAN,
    remarks=_STRING,
)
ADDRESS = _struct_fields(
    addressid=_STRING,
    street=_STRING,
    house_number=_INT,
    zipcode=_STRING,
    city=_STRING,
    latitude=_DOUBLE,
    modified_by=_STRING,
)
LINK = _struct_fields(
    addressid=_STRING, personid=_STRING, address_type=_STRING, modified_by=_STRING
)
GEOCODE = _struct_fields(
    locationid=_STRING,
    zipcode=_STRING,
    latitude=_DOUBLE,
    longitude=_DOUBLE,
    addressid=_STRING,
)
ATTRIBUTE = _struct_fields(
    personid=_STRING, attr_name=_STRING, attr_type=_STRING, attr_value=_STRING
)
DOCUMENT = _struct_fields(
    documentid=_STRING,
    objectid=_STRING,
    objecttype=_STRING,
    title=_STRING,
    data=BinaryType(),
)


def typed_log(payload_fields: list[StructField]) -> StructType:
    """Build a change log schema with the given payload fields."""
    return StructType([*_LOG_FIELDS, *_HEADER_FIELDS, *payload_fields])


ENCODED_LOG = StructType(
    [*_LOG_FIELDS, *_struct_fields(topic=_STRING, record_value=BinaryType())]
)

LOG_SCHEMAS = {
    "person_log": typed_log(PERSON),
    "address_log": typed_log(ADDRESS),
    "person_address_log": typed_log(LINK),
    "geocode_log": typed_log(GEOCODE),
    "attribute_log": typed_log(ATTRIBUTE),
    "preference_log": typed_log(ATTRIBUTE),
    "document_log": typed_log(DOCUMENT),
    "topic_records": ENCODED_LOG,
    "list_records": ENCODED_LOG,
}

# Source logs for the person document, in the order the jobs expect them.
DOCUMENT_SOURCES = ("person_log", "person_address_log", "address_log")
