"""Expressions that format values as human-readable strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit names for successive powers of 1000, in ascending order.
QUANTITY_UNITS = ("thousand", "million", "billion", "trillion")


def format_quantity(count: Column) -> Column:
    """Format a count with two decimals in the largest unit that does not exceed it: '999.00', '5.00 million'."""

    def format_scaled(divisor: int) -> Column:
        return (
            (count.cast("decimal(19,0)") / divisor).cast("decimal(21,2)").cast("string")
        )

    text = format_scaled(1)
    for power, unit in enumerate(QUANTITY_UNITS, start=1):
        divisor = 1000**power
        text = F.when(
            F.abs(count) >= divisor, F.concat(format_scaled(divisor), F.lit(f" {unit}"))
        ).otherwise(text)
    return text
