"""Statistical helpers for columns and small arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, shiftright, sort_array, when

REPORTED_DECIMALS = 6


def round_for_report(value: Column) -> Column:
    """Round a fitted value to the precision used in reports."""
    return F.round(value, REPORTED_DECIMALS)


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    value = col(value) if isinstance(value, str) else value
    return F.sum(when(condition, value).otherwise(0))


def array_median(values: Column) -> Column:
    """Return the median of a non-empty array, averaging the two middle values if its length is even."""
    sorted_values = sort_array(values)
    size = F.size(values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2
