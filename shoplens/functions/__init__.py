"""Column expressions shared by the reports."""

from shoplens.functions.calendar import (day, month, month_index, month_name, month_start,
                                         quarter, week_start, year)
from shoplens.functions.ratios import round_half_up, rounded_ratio

__all__ = ["day", "month", "month_index", "month_name", "month_start", "quarter",
           "round_half_up", "rounded_ratio", "week_start", "year"]
