"""Strict string parsers. Each returns null for invalid input instead of raising an error."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    concat_ws,
    convert_timezone,
    from_json,
    get,
    lit,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from clicktide.functions.columns import ColumnLike, as_column
from clicktide.functions.times import epoch_timestamp_ntz

# Space and the ASCII control characters below it (0x00-0x20).
TRIM_CHARS = "".join(chr(code) for code in range(0x21))

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# Access log timestamp format: dd/MM/yyyy:HH:mm:ss.
LOG_TIME_PATTERN = (
    r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-5][0-9]\z"
)


def strip_blanks(text: ColumnLike) -> Column:
    """Trim leading and trailing spaces and control characters."""
    return btrim(text, lit(TRIM_CHARS))


def empty_as_null(text: ColumnLike) -> Column:
    """Replace empty strings with null."""
    return when(as_column(text) != "", as_column(text))


def parse_integer(text: ColumnLike, sql_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign, returning null on ``sql_type`` overflow."""
    return when(
        as_column(text).rlike(INTEGER_PATTERN), as_column(text).try_cast(sql_type)
    )


def parse_log_time(text: ColumnLike, zone: str = "UTC") -> Column:
    """Strictly parse a valid ``dd/MM/yyyy:HH:mm:ss`` timestamp in ``zone`` to epoch seconds."""
    year, month, day, time = (
        substring(text, *span) for span in ((7, 4), (4, 2), (1, 2), (12, 8))
    )
    iso_text = concat_ws(" ", concat_ws("-", year, month, day), time)
    timestamp = when(
        as_column(text).rlike(LOG_TIME_PATTERN), iso_text.try_cast("timestamp_ntz")
    )
    if zone != "UTC":
        timestamp = convert_timezone(lit(zone), lit("UTC"), timestamp)
    return (timestamp - epoch_timestamp_ntz()).cast("bigint")


def extract_json_integer(json_col: ColumnLike, key: str) -> Column:
    """Extract the unquoted 64-bit integer at a top-level ``key`` of a well-formed JSON object."""
    # Spark ignores trailing content after a JSON value, so append a sentinel element to force a
    # full parse. The sentinel holds the input's own hash, so the input cannot forge it.
    sentinel = xxhash64(json_col)
    parsed = from_json(
        concat(lit("["), json_col, lit(f",{{{json.dumps(key)}:"), sentinel, lit("}]")),
        ArrayType(StructType([StructField(key, LongType())])),
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    return when(get(parsed, 1)[key] == sentinel, get(parsed, 0)[key])
