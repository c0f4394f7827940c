"""Column expressions shared by the operators and reports."""

from visitlens.functions.exprs import (
    TimeWindow,
    channel_group,
    month_label,
    ratio_half_up,
    ts,
    week_start_monday,
    week_start_sunday,
)

__all__ = [
    "TimeWindow",
    "channel_group",
    "month_label",
    "ratio_half_up",
    "ts",
    "week_start_monday",
    "week_start_sunday",
]
