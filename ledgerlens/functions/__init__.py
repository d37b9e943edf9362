"""Shared column expressions used by the analyses."""

from ledgerlens.functions.expressions import (
    MONEY,
    REPORT_SEGMENT_LABELS,
    SEGMENT_LABELS,
    age_group,
    cost_band,
    customer_segment,
    days_between,
    full_name,
    has_cents,
    int_div,
    mean,
    month_boundaries,
    month_start,
    percent_text,
    period_start,
    product_tier,
    ratio,
    quarter_start,
    safe_ratio,
    sign_label,
    year_boundaries,
    year_of,
    year_start,
)

__all__ = [
    "MONEY", "REPORT_SEGMENT_LABELS", "SEGMENT_LABELS", "age_group", "cost_band", "customer_segment",
    "days_between", "full_name", "has_cents", "int_div", "mean", "month_boundaries", "month_start",
    "percent_text", "period_start", "product_tier", "ratio", "quarter_start", "safe_ratio", "sign_label",
    "year_boundaries", "year_of", "year_start",
]
