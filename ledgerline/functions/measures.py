"""Business measures as Spark Column expressions.

All money stays DECIMAL until the final projection: Spark's decimal
arithmetic is exact here (a line's revenue is DECIMAL(31,6), sums are
DECIMAL(38,6)), so totals do not depend on partitioning or summation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.model import COMPLETED_STATUSES


def completed(status: str = "status") -> Column:
    """True for orders that count as sales: status exactly Delivered or Shipped."""
    return F.col(status).isin(*COMPLETED_STATUSES)


def line_revenue(quantity: str = "quantity", unit_price: str = "unit_price",
                 discount: str = "discount") -> Column:
    """quantity x unit_price x (1 - discount), exact; null when a factor is null."""
    return F.col(quantity) * F.col(unit_price) * (F.lit(1) - F.col(discount))


def line_list_revenue(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """quantity x unit_price, before discount."""
    return F.col(quantity) * F.col(unit_price)


def line_profit(quantity: str = "quantity", unit_price: str = "unit_price",
                cost: str = "cost", discount: str = "discount") -> Column:
    """quantity x (unit_price - cost) x (1 - discount): the discount reduces cost too."""
    return F.col(quantity) * (F.col(unit_price) - F.col(cost)) * (F.lit(1) - F.col(discount))


def year_month(date_col: str | Column) -> Column:
    """yyyy-MM text of a date."""
    col = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.date_format(col, "yyyy-MM")


def money(col: str | Column, places: int = 2) -> Column:
    """Round a decimal half away from zero and hand it out as DOUBLE."""
    col = F.col(col) if isinstance(col, str) else col
    return F.round(col, places).cast("double")


def months_between_calendar(later: str, earlier: str) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (negative when earlier is later)."""
    return ((F.year(later) - F.year(earlier)) * 12
            + (F.month(later) - F.month(earlier))).cast("long")


_EPOCH_DAY = "1970-01-01"


def utc_day_number(ts: str | Column) -> Column:
    """Days since 1970-01-01 of a timestamp's UTC date, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_seconds(col) / 86400).cast("long")


def day_number(date_col: str | Column) -> Column:
    """Days since 1970-01-01 of a date."""
    col = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.datediff(col, F.lit(_EPOCH_DAY).cast("date")).cast("long")
