"""Column expressions shared by the analyses."""

from regulars.functions.labels import (
    age_band,
    cadence_bucket,
    frequency_bucket,
    full_name,
    retention_segment,
)
from regulars.functions.money import net_revenue, pct, round_half_up

__all__ = [
    "age_band",
    "cadence_bucket",
    "frequency_bucket",
    "full_name",
    "net_revenue",
    "pct",
    "retention_segment",
    "round_half_up",
]
