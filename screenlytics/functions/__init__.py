"""Column expressions shared by the reports; all are built-in Spark expressions."""

from screenlytics.functions.columns import (
    NULL_MARKER,
    list_elements,
    mean_from_tenths,
    rating_1dp,
    rating_tenths,
    round2_half_up_from_tenths,
    unmarked,
    utc_day,
)

__all__ = [
    "NULL_MARKER",
    "list_elements",
    "mean_from_tenths",
    "rating_1dp",
    "rating_tenths",
    "round2_half_up_from_tenths",
    "unmarked",
    "utc_day",
]
