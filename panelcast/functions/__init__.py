"""Column expressions: text parsing, price rules and forecast arithmetic.

Each function maps Columns to a Column and stays inside whole-stage codegen;
none of them is a Python UDF.
"""

from panelcast.functions.finance import (
    clip_return,
    confidence_score,
    fallback_mean,
    log_ratio,
    pct_change,
    repair_price,
    round_or_null,
    safe_log,
    to_price,
)
from panelcast.functions.text import (
    clean_number,
    date_from_parts,
    month_key,
    parse_month_day_year,
    parse_month_request,
    parse_observation_time,
    strip_ws,
)

__all__ = [
    "clean_number",
    "clip_return",
    "confidence_score",
    "date_from_parts",
    "fallback_mean",
    "log_ratio",
    "month_key",
    "parse_month_day_year",
    "parse_month_request",
    "parse_observation_time",
    "pct_change",
    "repair_price",
    "round_or_null",
    "safe_log",
    "strip_ws",
    "to_price",
]
