"""Column expressions that render a chat template and parse it back losslessly.

Every control token starts with ``[`` or ``<``. Both characters are escaped in message text, so a
message cannot inject a token that ends its turn or starts another.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    replace,
    struct,
    transform,
    when,
)

BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
# For any other role, the role name is written between OTHER_ROLE and OTHER_OPENING.
OTHER_ROLE = "[ROLE]"
OTHER_OPENING = "[TURN]"
OTHER_CLOSING = "[/TURN]"

_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), ("[", "&#91;"))


def escape(text: Column) -> Column:
    for character, entity in _ESCAPES:
        text = replace(text, lit(character), lit(entity))
    return text


def unescape(text: Column) -> Column:
    for character, entity in reversed(_ESCAPES):
        text = replace(text, lit(entity), lit(character))
    return text


def turn_prefix(role: Column) -> Column:
    """Return the opening marker for a turn with the given role."""
    role_cases = (
        when(role == name, markers[0]) for name, markers in ROLE_MARKERS.items()
    )
    return coalesce(
        *role_cases, concat(lit(OTHER_ROLE), escape(role), lit(OTHER_OPENING))
    )


def turn_suffix(role: Column) -> Column:
    """Return the closing marker for a turn with the given role."""
    role_cases = (
        when(role == name, markers[1]) for name, markers in ROLE_MARKERS.items()
    )
    return coalesce(*role_cases, lit(OTHER_CLOSING))


def render_turn(role: Column, text: Column) -> Column:
    return concat(turn_prefix(role), escape(text), turn_suffix(role))


def parse_turns(rendered: Column) -> Column:
    """Parse a rendered conversation into the ``role`` and original ``text`` of each turn."""
    known_role_pattern = "|".join(
        re.escape(markers[0]) for markers in ROLE_MARKERS.values()
    )
    other_role_pattern = rf"{re.escape(OTHER_ROLE)}([^\[<]*){re.escape(OTHER_OPENING)}"
    pattern = lit(rf"(?:({known_role_pattern})|{other_role_pattern})([^\[<]*)")
    groups = (
        regexp_extract_all(rendered, pattern, group_index).alias(name)
        for group_index, name in enumerate(("marker", "role", "text"), 1)
    )

    def parse_turn(match: Column) -> Column:
        role_cases = (
            when(match["marker"] == markers[0], name)
            for name, markers in ROLE_MARKERS.items()
        )
        role = coalesce(*role_cases, unescape(match["role"]))
        return struct(role.alias("role"), unescape(match["text"]).alias("text"))

    return transform(arrays_zip(*groups), parse_turn)
