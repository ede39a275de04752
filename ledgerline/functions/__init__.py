"""Column expressions: sales measures and exact rounding."""

from ledgerline.functions.measures import (completed, day_number, line_list_revenue,
                                           line_profit, line_revenue, money,
                                           months_between_calendar, utc_day_number, year_month)
from ledgerline.functions.rounding import round_ratio

__all__ = ["completed", "day_number", "line_list_revenue", "line_profit", "line_revenue",
           "money", "months_between_calendar", "round_ratio", "utc_day_number", "year_month"]
