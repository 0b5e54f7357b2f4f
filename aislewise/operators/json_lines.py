"""Strictly parse JSON lines, apply defaults for missing keys and validate the records."""

from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    from_json,
    get_json_object,
    lit,
    make_valid_utf8,
    schema_of_variant,
    struct,
    when,
    xxhash64,
)

from aislewise import rules
from aislewise.functions.binding import let
from aislewise.functions.dates import utc_date
from aislewise.operators import flat_json
from aislewise.operators.clean import rejection_reason, clean_fields
from aislewise.schemas import RECORD_FIELDS

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(flat_json)

# Defaults for missing keys. They do not apply to keys with an explicit null.
_ABSENT_KEY_DEFAULTS = {
    "name": rules.PLACEHOLDER_NAME,
    "category": rules.PLACEHOLDER_CATEGORY,
    "company": rules.PLACEHOLDER_COMPANY,
}

# Variants distinguish a missing key from a null, and a string from a number or an object.
_RECORD_SCHEMA = ", ".join(
    [*(f"{name} variant" for name in RECORD_FIELDS), "broken string"]
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into its nine raw fields and add a validation `status`.

    The status is 'accepted', 'malformed' or the record's rejection reason. `payload` is set to null
    for accepted lines.
    """
    record_status = rejection_reason().otherwise("accepted")
    return (
        _parse_lines(lines)
        .withColumn(
            "status", when(col("well_formed"), record_status).otherwise("malformed")
        )
        .withColumn("payload", when(~_is_accepted(), col("payload")))
        .drop("well_formed")
    )


def accepted_lines(validated: DataFrame) -> DataFrame:
    """Return the lines accepted by `validate_lines`, with their fields cleaned."""
    return clean_fields(
        validated.filter(_is_accepted()).drop("payload"), *RECORD_FIELDS
    )


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Return malformed and rejected lines with their raw payload, status and snapshot date."""
    rejected = validated.filter(~_is_accepted()).drop(*RECORD_FIELDS)
    return rejected.withColumn("snapshot_date", utc_date(col("received_at")))


def as_raw_listings(validated: DataFrame) -> DataFrame:
    """Convert accepted lines to raw listings, using their delivery order and timestamp."""
    ingest_columns = col("line_id").alias("ingest_seq"), col("received_at").alias(
        "scraped_at"
    )
    return validated.filter(_is_accepted()).select(*ingest_columns, *RECORD_FIELDS)


def _is_accepted() -> Column:
    return col("status") == "accepted"


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each `payload` into raw fields and add a `well_formed` flag.

    A well-formed line is a single JSON object whose known keys are each missing, null or a string.
    Spark's parser also rejects valid JSON with very deep nesting, huge numbers or duplicate nested
    keys, so a Python fallback reparses only the lines that Spark rejects.
    """
    parsed = lines.withColumn("fields", _fields(col("payload")))
    fallback_json = _sanitise_json(
        when(col("fields").isNull(), make_valid_utf8("payload"))
    )
    return (
        parsed.withColumn("second_try", fallback_json)
        .withColumn("fields", coalesce("fields", _fields(col("second_try"))))
        .select(
            *lines.columns, col("fields").isNotNull().alias("well_formed"), "fields.*"
        )
    )


def _fields(json: Column) -> Column:
    """Parse JSON into a struct of the nine raw fields, or null if Spark finds it malformed."""

    def extract_if_valid(record: Column) -> Column:
        conditions = [
            record.isNotNull(),
            record["broken"].isNull(),
            _is_single_json_value(json),
            *(_is_string_or_null(record[name]) for name in RECORD_FIELDS),
        ]
        fields = (
            _string_or_default(record[name], name).alias(name) for name in RECORD_FIELDS
        )
        return when(reduce(and_, conditions), struct(*fields))

    return let(from_json(json, _RECORD_SCHEMA, _STRICT_JSON_OPTIONS), extract_if_valid)


def _sanitise_json(json: Column) -> Column:
    """Project a valid JSON object onto its known keys, in a form within Spark's parser limits."""

    @arrow_udf("string")
    def project_known_keys(payloads: pa.Array) -> pa.Array:
        lines = payloads.to_pylist()
        objects = (
            line and flat_json.project_json_keys(line, RECORD_FIELDS) for line in lines
        )
        return pa.array(objects, pa.string())

    return project_known_keys(json)


def _is_single_json_value(json: Column) -> Column:
    """Check that nothing follows the first JSON value, as Spark's parser ignores trailing content.

    The input is wrapped in an array and followed by a sentinel, which is the second element only if
    the input is exactly one value. The sentinel is the input's hash, so the input cannot spoof it.
    """
    sentinel = xxhash64(json).cast("string")
    array = concat(lit("["), json, lit(","), sentinel, lit("]"))
    return get_json_object(array, "$[1]") == sentinel


def _is_string_or_null(value: Column) -> Column:
    return value.isNull() | schema_of_variant(value).isin("STRING", "VOID")


def _string_or_default(value: Column, name: str) -> Column:
    return when(value.isNull(), _ABSENT_KEY_DEFAULTS.get(name)).otherwise(
        value.cast("string")
    )
