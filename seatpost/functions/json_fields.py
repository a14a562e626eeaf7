"""Strictly typed access to the members of a JSON request body.

``from_json`` parses ``2`` and ``"2"`` to the same string, but requests with wrongly typed fields
must be rejected. Each string literal is therefore prefixed with a one-letter tag before parsing:
a parsed value that starts with the tag was a string, and any other is the value's JSON text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    from_json,
    lit,
    map_entries,
    regexp_replace,
    substr,
    try_element_at,
    when,
)

_STRING_TAG = "s"
_STRING_LITERAL_PATTERN = r'"((?:[^"\\]++|\\.)*+)("?)'
_OBJECT_START_PATTERN = r"\A[ \t\r\n]*\{"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def members(body: Column) -> Column:
    """Parse the leading JSON object in ``body`` into ordered entries, keeping duplicate keys.

    Returns null if the object is missing or malformed. Trailing text is ignored.
    """
    tagged = regexp_replace(body, _STRING_LITERAL_PATTERN, f'"{_STRING_TAG}$1$2')
    parsed = from_json(tagged, "map<string,string>", _STRICT_JSON_OPTIONS)
    return when(body.rlike(_OBJECT_START_PATTERN), map_entries(parsed))


def get_member(object_members: Column, name: str) -> Column:
    """Return the last value for ``name``, ignoring ASCII case; null if it is missing or null."""
    pattern = rf"(?i)\A{_STRING_TAG}\Q{name}\E\z"
    matches = F.filter(object_members, lambda entry: entry["key"].rlike(pattern))
    return try_element_at(matches, lit(-1))["value"]


def as_text(value: Column) -> Column:
    """Return a ``get_member`` value without its tag, or null if it is not a JSON string."""
    return when(value.startswith(_STRING_TAG), substr(value, lit(len(_STRING_TAG) + 1)))


def as_integer(value: Column) -> Column:
    """Parse a ``get_member`` value as a 64-bit integer (no fraction or exponent), else null."""
    return when(value.rlike(r"\A-?[0-9]+\z"), value.try_cast("long"))
