"""Ad-hoc search and field extraction on raw JSON payloads, for data the fixed schema does not cover.

Both operators require a ``payload`` column. The raw table already has one; use ``with_payload`` to add it to messages.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.parsing import (
    as_flag,
    as_integer,
    as_number,
    evaluate_once,
    parse_json_object,
    utf8_text,
)
from contrail.schemas import VARIANT, struct

# Matches a top-level JSON member followed by an optional nested path.
JSON_PATH_PATTERN = re.compile(r"\$\.(?P<member>\w+)(?P<inner>.*)")

TYPE_CONVERTERS = {
    "string": lambda value: value,
    "double": as_number,
    "bigint": as_integer,
    "boolean": as_flag,
}


def with_payload(messages: DataFrame) -> DataFrame:
    """Decode the message value into ``payload`` (null if invalid UTF-8) and drop the binary key and value."""
    return messages.withColumn("payload", utf8_text(F.col("msg_value"))).drop(
        "msg_key", "msg_value"
    )


def search(
    df: DataFrame,
    like_patterns: Mapping[str, str] | None = None,
    regex_patterns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per input row and matching pattern, labelled in ``search_name``, using a single scan.

    ``like_patterns`` must match the whole payload; ``regex_patterns`` may match anywhere in it.
    """
    payload = F.col("payload")
    matches = [
        F.when(_matches_like_pattern(payload, pattern), name)
        for name, pattern in (like_patterns or {}).items()
    ]
    matches += [
        F.when(payload.rlike(pattern), name)
        for name, pattern in (regex_patterns or {}).items()
    ]
    if not matches:
        raise ValueError("Give at least one wildcard pattern or regular expression.")
    return df.select(F.explode(F.array(matches)).alias("search_name"), "*").filter(
        F.col("search_name").isNotNull()
    )


def extract(df: DataFrame, fields: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Add a column for each of ``fields``, which are ``name: (path, type)`` like ``("$.relay.squawk", "string")``.

    The payload is parsed once, and the members that no path names are skipped.
    """
    path_matches = {
        name: JSON_PATH_PATTERN.fullmatch(path) for name, (path, _) in fields.items()
    }
    if not all(path_matches.values()):
        raise ValueError("Each path must begin with a top-level member, like $.relay.")
    payload_schema = struct(
        **{path_match["member"]: VARIANT for path_match in path_matches.values()}
    )
    raw_values = {
        name: F.try_variant_get(
            F.col("members")[path_match["member"]], f"${path_match['inner']}", "string"
        )
        for name, path_match in path_matches.items()
    }
    return (
        df.select(
            "*",
            evaluate_once(parse_json_object(F.col("payload"), payload_schema)).alias(
                "members"
            ),
        )
        .withColumns(
            {
                name: TYPE_CONVERTERS[type_name](raw_values[name])
                for name, (_, type_name) in fields.items()
            }
        )
        .drop("members")
    )


def _matches_like_pattern(text: Column, pattern: str) -> Column:
    """Match a LIKE pattern, prefiltering on its longest literal substring to reject most rows cheaply."""
    return text.contains(max(re.split(r"[%_\\]", pattern), key=len)) & text.like(
        pattern
    )
