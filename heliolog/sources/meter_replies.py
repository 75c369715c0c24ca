"""Parse stored HTTP responses from the meter service.

A body looks like `{"meter_readings": [{"value": 120500, "read_at": 1717434300}]}`. An entry is
valid if the status is 200, the body is well-formed JSON and both fields are JSON integers.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliolog.operators.columns import evaluate_once

HTTP_OK = 200

_BODY_SCHEMA = "struct<meter_readings: array<string>, end_mark: string>"
_ENTRY_SCHEMA = "struct<value: bigint, read_at: bigint>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ESCAPED_QUOTE_OR_BACKSLASH = r'\\["\\]|\\u0022'
_YEAR_2100_EPOCH_S = 4_102_444_800


def parse_all_readings(responses: DataFrame) -> DataFrame:
    """Return one row per valid entry, with `meter_no` (1-based position), `reading` and `read_at`."""
    exploded = _with_entries(responses).select(
        "*", F.posexplode("entries").alias("index", "entry")
    )
    readings = _with_reading(exploded, F.col("entry")).filter(F.isnotnull("reading"))
    meter_no = (F.col("index") + 1).alias("meter_no")
    return readings.select("response_id", meter_no, "site_id", "reading", "read_at")


def parse_first_readings(responses: DataFrame) -> DataFrame:
    """Return each response with its first entry's `reading` and `read_at`, or a `defect` reason."""
    defect = (
        F.when(~F.col("http_status").eqNullSafe(HTTP_OK), "failed_request")
        .when(F.isnull("entries"), "unreadable_body")
        .when(F.isnull("reading"), "no_usable_entry")
    )
    return _with_reading(_with_entries(responses), F.get("entries", 0)).select(
        "response_id", "site_id", "ts", "reading", "read_at", defect.alias("defect")
    )


def _with_entries(responses: DataFrame) -> DataFrame:
    """Add `entries` as raw JSON strings, so that a malformed entry does not invalidate the rest."""
    ok_body = F.when(F.col("http_status") == HTTP_OK, F.col("response_body"))
    # Replace escaped quotes so that an entry that is a JSON string cannot later parse as an object.
    sanitized = F.regexp_replace(ok_body, _ESCAPED_QUOTE_OR_BACKSLASH, "?")
    # Spark ignores trailing text after a complete JSON value. To detect it, wrap the body in an
    # array ending in a random sentinel: trailing text either fails to parse or hides the sentinel.
    sentinel = uuid.uuid4().hex
    wrapped = F.concat(F.lit("["), sanitized, F.lit(f',{{"end_mark":"{sentinel}"}}]'))
    parsed = evaluate_once(
        responses,
        bodies=F.from_json(wrapped, f"array<{_BODY_SCHEMA}>", _STRICT_JSON_OPTIONS),
    )
    is_well_formed = (F.size("bodies") == 2) & (
        F.get("bodies", 1)["end_mark"] == sentinel
    )
    return parsed.withColumn(
        "entries", F.when(is_well_formed, F.get("bodies", 0)["meter_readings"])
    )


def _with_reading(df: DataFrame, entry: Column) -> DataFrame:
    parsed = evaluate_once(
        df, fields=F.from_json(entry, _ENTRY_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    value = F.col("fields.value")
    read_at = F.col("fields.read_at")
    is_valid = value.isNotNull() & (read_at >= 0) & (read_at < _YEAR_2100_EPOCH_S)
    return parsed.withColumns(
        {
            "reading": F.when(is_valid, value),
            "read_at": F.when(is_valid, F.timestamp_seconds(read_at)),
        }
    )
