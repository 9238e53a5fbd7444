"""Business parameters of the reports.

Every analysis takes these as arguments; the values here are the defaults
the scheduled jobs use. Nothing in the library reads the clock: ``as_of``
is always explicit so a rerun reproduces a report.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field
from datetime import date


def md5_hex(text: str) -> str:
    return hashlib.md5(text.encode("utf-8")).hexdigest()


@dataclass(frozen=True)
class ReportParams:
    # Day the landed exports were taken; periods are counted back from its month.
    as_of: date = date(2026, 4, 12)
    # Floor of the monthly reporting marts.
    since: date = date(2023, 1, 1)
    # Foreign store, reported separately from the domestic network.
    excluded_stores: tuple[str, ...] = ("KVX",)
    # Sale teams outside the domestic store network: the foreign store and the foreign e-shop.
    excluded_teams: tuple[str, ...] = ("eKV", "KVX")
    # Client hash of an empty phone number: walk-in sales with no identified client.
    walk_in_client: str = field(default_factory=lambda: md5_hex(""))
    # Brand word searched for in search-console queries.
    brand: str = "lunetta"
    # Exam capacity: exams a day, working days a month, utilisation target.
    exams_per_day: int = 20
    days_per_month: int = 26
    capacity_target: float = 0.6


DEFAULTS = ReportParams()
