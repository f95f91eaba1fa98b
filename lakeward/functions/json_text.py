"""SQL expressions for strict JSON parsing with Spark's built-in parser.

They are SQL strings rather than Columns because the catalog views of raw tables also use them.

``from_json`` stops at the end of the first value, so it accepts ``{"a":1} junk``. To detect
trailing content, the input is wrapped as ``[<text>, <sentinel>]``: the sentinel is parsed as the
second element only if the input is exactly one value.

``from_json`` also reformats fractions, exponents and negative zero as doubles. These numbers are
encoded as marker-prefixed strings before parsing, so every number, at any nesting depth, keeps its
exact original representation.
"""

from __future__ import annotations

import json

from lakeward.sqltext import literal

# Tokens chosen to avoid accidental collisions with real data.
_END_SENTINEL = "end-7f3c9b1e52d8"
_NUMBER_MARKER = "num-7f3c9b1e52d8:"

_STRICT_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'maxNumLen', '2147483647', 'maxStringLen', '2147483647')"
)

_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_INTEGER = r"(?:0|-?[1-9]\d*+)(?![.eE])"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Skip numbers used as object keys, since quoting them would make invalid JSON valid.
_UP_TO_NUMBER = rf'\G((?:{_STRING}|[^"\d-]++|{_INTEGER})*+)({_NUMBER})(?!\s*+:)'


def json_array_sql(text: str) -> str:
    """Build SQL that parses ``text`` to a string array, or null if not exactly one JSON array."""
    return _strip_number_markers(
        _parse_with_sentinel(text, "array<string>", seal=[_END_SENTINEL], seal_key="1")
    )


def json_object_sql(text: str) -> str:
    """Build SQL that parses ``text`` to a map, or null if not exactly one JSON object.

    The map holds the top-level members, preserving order and duplicate keys. Extract its values
    with :func:`member_values_sql`.
    """
    return _parse_with_sentinel(
        text, "map<string,string>", seal={"seal": _END_SENTINEL}, seal_key="'seal'"
    )


def member_values_sql(members: str) -> str:
    """Build SQL that extracts each member's value as a string.

    Strings are unquoted, JSON null becomes null, and other values remain JSON text.
    """
    return _strip_number_markers(f"map_values({members})")


def _strip_number_markers(values: str) -> str:
    nested_marker_regex = literal(f'"{_NUMBER_MARKER}([^"]*+)"')
    return (
        f"transform({values}, _value -> CASE"
        f" WHEN NOT contains(_value, '{_NUMBER_MARKER}') THEN _value"
        f" WHEN startswith(_value, '{_NUMBER_MARKER}') THEN substr(_value, {len(_NUMBER_MARKER) + 1})"
        f" ELSE regexp_replace(_value, {nested_marker_regex}, '$1') END)"
    )


def _parse_with_sentinel(
    text: str, value_type: str, seal: object, seal_key: str
) -> str:
    marked = (
        f"regexp_replace({text}, {literal(_UP_TO_NUMBER)}, '$1\"{_NUMBER_MARKER}$2\"')"
    )
    wrapped = f"concat('[', {marked}, ',{json.dumps(seal)}]')"
    pair = f"from_json({wrapped}, 'array<{value_type}>', {_STRICT_OPTIONS})"
    is_valid = f"size(_pair) = 2 AND try_element_at(get(_pair, 1), {seal_key}) = '{_END_SENTINEL}'"
    # Bind the pair to a lambda variable so it is parsed once regardless of optimizer inlining.
    return (
        f"transform(array({pair}), _pair -> CASE WHEN {is_valid} THEN _pair[0] END)[0]"
    )
