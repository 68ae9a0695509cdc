"""Parsers for untrusted bytes and JSON. Invalid input yields null instead of raising an error."""

import math
import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from contrail.schemas import BOOLEAN, STRING, struct

# All Unicode whitespace characters; the highest is the ideographic space (U+3000).
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Matches a decimal number. Spark's cast alone would also accept Java literals such as "350f" and "0x1p3".
NUMBER_PATTERN = r"^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*$"

# Spark's JSON parser ignores anything after the first value. To detect trailing content, the input is wrapped in an
# envelope array and followed by a sentinel object with this key, which is random so that input cannot spoof it. The
# sentinel is parsed as the second element only if the input is exactly one JSON value.
SENTINEL_KEY = f"seal_{uuid.uuid4().hex}"

PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "stumbled_on",
}


def utf8_text(value: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(value.cast("string"))


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse exactly one JSON object into a struct. Types are strict: a mismatch nulls only the affected field.

    Spark treats malformed syntax inside a field as a type mismatch and continues. The few records it flags as corrupt
    are therefore parsed again without extracting their fields, which succeeds only if the syntax is valid.
    """
    envelope = F.concat(
        F.lit(f'{{"{SENTINEL_KEY}":['),
        text,
        F.lit(f',{{"{SENTINEL_KEY}":true}}],"closed":true}}'),
    )
    envelope_schema = struct(
        **{SENTINEL_KEY: ArrayType(struct(schema, **{SENTINEL_KEY: BOOLEAN}))},
        closed=BOOLEAN,
        stumbled_on=STRING,
    )
    parsed = F.from_json(envelope, envelope_schema, PARSER_OPTIONS)
    is_well_formed = F.from_json(envelope, struct(closed=BOOLEAN), PARSER_OPTIONS)[
        "closed"
    ]

    def extract_object(record: Column) -> Column:
        is_valid = (
            F.get(record[SENTINEL_KEY], 1)[SENTINEL_KEY]
            & record["closed"]
            & (record["stumbled_on"].isNull() | is_well_formed)
        )
        return F.when(is_valid, F.get(record[SENTINEL_KEY], 0).dropFields(SENTINEL_KEY))

    # Binding the envelope to a lambda variable lets it be referenced several times but parsed only once.
    return F.transform(F.array(parsed), extract_object)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its result instead of recomputing it.

    Predicate pushdown inlines a projected expression into each filter, but never crosses a generator.
    This generator yields exactly one row per input row. Only one such column is allowed per ``select``.
    """
    return F.explode(F.array(value))


def is_finite(number: Column) -> Column:
    """Return whether ``number`` is finite: false for NaN and infinities, null for null."""
    return F.abs(number) < math.inf


def null_if_not_finite(number: Column) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(number), number)


def as_text(token: Column) -> Column:
    """Trim leading and trailing whitespace from a JSON token."""
    return F.btrim(token, F.lit(WHITE_SPACE))


def as_number(token: Column) -> Column:
    """Parse a JSON token as a finite double."""
    # Unlike ``null_if_not_finite``, this parses the token only once.
    return F.nullif(F.nullif(_parse_double(token), F.lit(math.inf)), F.lit(-math.inf))


def as_integer(token: Column) -> Column:
    """Parse a JSON token as a 64-bit integer, truncating any fractional part."""
    return F.coalesce(token.try_cast("bigint"), _parse_double(token).try_cast("bigint"))


def as_flag(token: Column) -> Column:
    """Parse a JSON token as a boolean, accepting true, false, 1 and 0."""
    return F.when(token.isin("true", "1"), True).when(token.isin("false", "0"), False)


def _parse_double(token: Column) -> Column:
    return F.when(token.rlike(NUMBER_PATTERN), token).try_cast("double")
