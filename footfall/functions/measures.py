"""Shared business metric definitions: purchases, revenue and conversion rate."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall import schema


def is_view() -> Column:
    return F.col("event_type") == schema.PAGE_VIEW


def is_cart() -> Column:
    return F.col("event_type") == schema.ADD_TO_CART


def is_purchase() -> Column:
    return F.col("event_type") == schema.PURCHASE


def count_sum(counts: Column | str) -> Column:
    """Aggregate: the sum of counts, or 0 if there are none."""
    return F.coalesce(F.sum(counts), F.lit(0))


def money_sum(amounts: Column | str) -> Column:
    """Aggregate: the exact sum of monetary amounts, or 0 if there are none."""
    return F.coalesce(F.sum(amounts), F.lit(0)).cast(schema.MONEY)


def purchase_revenue() -> Column:
    """Aggregate: total purchase revenue. Add-to-cart events also have a price but do not count as revenue."""
    return money_sum(F.when(is_purchase(), F.col("price")))


def view_and_purchase_counts() -> list[Column]:
    """Return the `page_views` and `purchases` aggregates that `conversion_rate` requires."""
    return [
        F.count_if(is_view()).alias("page_views"),
        F.count_if(is_purchase()).alias("purchases"),
    ]


def conversion_rate() -> Column:
    """Return purchases per page view, or null if there are no page views."""
    return F.try_divide("purchases", "page_views")


def mean_price(total: Column | str, count: Column | str) -> Column:
    """Divide an exact total by a count, rounding half away from zero to cents. Return null if the count is 0.

    `avg` rounds to six decimal places first, so a mean just below half a cent could be rounded up incorrectly.
    """
    return F.try_divide(total, count).cast(schema.PRICE)
