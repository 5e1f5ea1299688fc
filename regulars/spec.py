"""Parameters shared by the cohort analyses."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

# Store key of the web shop; every other key is a physical store.
ONLINE_STORE = 999999


@dataclass(frozen=True)
class CohortSpec:
    """Which customers form the mature cohort and how long their first year is.

    The cohort is every customer whose first purchase falls between
    ``max_age_months`` and ``min_age_months`` calendar months before the anchor
    (the latest order date, never the clock), both ends included. A customer's
    first year runs from the first purchase to ``window_days`` days after it,
    that last day included. ``as_of`` drops every line dated after it, so the
    analyses can be replayed as of an earlier day.
    """

    min_age_months: int = 12
    max_age_months: int = 24
    window_days: int = 365
    as_of: dt.date | str | None = None

    def with_as_of(self, as_of: dt.date | str | None) -> "CohortSpec":
        return replace(self, as_of=as_of)


def resolve_spec(as_of=None, spec: CohortSpec | None = None, **overrides) -> CohortSpec:
    """``spec`` (default: the standard cohort) with ``as_of`` and any non-None overrides applied."""
    spec = spec or CohortSpec()
    if as_of is not None:
        spec = spec.with_as_of(as_of)
    changes = {k: v for k, v in overrides.items() if v is not None}
    return replace(spec, **changes) if changes else spec
