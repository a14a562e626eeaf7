"""Parse ids that are serialized as strings."""

from pyspark.sql import Column
from pyspark.sql.functions import when

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def parse_id(text: Column) -> Column:
    """Parse ``text`` as a 64-bit integer, returning null if it is invalid.

    A sign, leading zeros and surrounding spaces are allowed. Fractions, other whitespace and
    non-ASCII digits are rejected, although a plain cast would accept some of them.
    """
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def exact_id(text: Column) -> Column:
    """Parse ``text`` as an id, returning null unless it is in canonical decimal form.

    Holds reference bookings by exact string match, so a hold for ``"07"`` does not match booking 7.
    """
    parsed_id = parse_id(text)
    return when(parsed_id.cast("string") == text, parsed_id)
