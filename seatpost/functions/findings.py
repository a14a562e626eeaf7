"""Explode each input row into one row per failed check."""

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, explode, lit, when


def explode_matching_checks(**checks: Column) -> Column:
    """Emit a row with the name of each check whose condition is true; null counts as false."""
    name_arrays = [
        when(condition, array(lit(name))).otherwise(array())
        for name, condition in checks.items()
    ]
    return explode(concat(*name_arrays))
