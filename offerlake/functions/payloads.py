"""Encode and decode the event wire format: a flat JSON object with string values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    map_from_arrays,
    regexp_replace,
    size,
    to_json,
    transform,
    when,
    xxhash64,
)

from offerlake.functions.text import as_column
from offerlake.schemas import to_ddl

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_NUMBER_PRECHECK_PATTERN = r":\s*+[-\d]"

# Captures the text since the previous match (group 1) and an unquoted numeric value (group 2).
_UNQUOTED_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}\]])"
)


def encode_json_object(keys: Column | str, values: Column | str) -> Column:
    """Encode equal-length arrays of unique keys and values as a JSON object with explicit nulls."""
    return to_json(map_from_arrays(keys, values))


def decode_json_object(payload: Column | str, fields: Sequence[str]) -> Column:
    """Parse ``fields`` into a struct of strings; null unless ``payload`` is one strict JSON object.

    Works around two ``from_json`` behaviors. It reformats numbers, so they are quoted first. It
    also ignores trailing content, so the payload is wrapped in an array whose second element, a
    checksum sentinel, is only reached if there is no trailing content.
    """
    payload = as_column(payload)
    checksum = xxhash64(payload).cast("string")
    quoted = when(
        payload.rlike(_NUMBER_PRECHECK_PATTERN),
        regexp_replace(payload, _UNQUOTED_NUMBER_PATTERN, '$1"$2"'),
    ).otherwise(payload)
    json_array = concat(lit("["), quoted, lit(',{"_checksum":"'), checksum, lit('"}]'))
    schema = to_ddl(dict.fromkeys([*fields, "_checksum"], "string"))
    parsed = from_json(json_array, f"array<struct<{schema}>>", _STRICT_JSON_OPTIONS)

    def extract_payload(items: Column) -> Column:
        is_valid = (size(items) == 2) & (get(items, 1)["_checksum"] == checksum)
        return when(is_valid, get(items, 0).dropFields("_checksum"))

    # Bind the array to a lambda variable so that the JSON is parsed only once.
    return transform(array(parsed), extract_payload)[0]
