"""The report request: period, tenant and the business constants of the report."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class ReportRequest:
    """Everything one report run depends on.

    ``start_date`` and ``end_date`` bound the inclusive report period (often a
    calendar month, but any range works). The look-back ("last month") runs
    from the first day of the month before ``start_date`` up to the day before
    ``start_date``.
    """

    start_date: dt.date
    end_date: dt.date
    # Tenant (bank) whose accounts the report covers.
    tenant: int = 53
    page: int = 1
    page_size: int = 100
    # Voice campaigns whose calls feed the look-back disposition.
    voice_lookback_campaigns: tuple[int, ...] = (
        2, 3, 4, 5, 6, 8, 9, 10, 11, 12, 1282, 1441, 1972, 1973, 1979, 2010, 2304, 2312,
    )
    # WhatsApp campaigns whose messages feed the look-back disposition.
    whatsapp_lookback_campaigns: tuple[int, ...] = (1283, 1442, 1974, 1975, 2305, 2313)
    # A reply to a voice call counts only when the call lasted more than this many seconds.
    response_min_call_seconds: int = 15
    # Settlement talk on a call shorter than this many seconds is discounted to "Other".
    brief_settlement_seconds: int = 60
    # Reply statuses, compared exactly.
    paid_statuses: tuple[str, ...] = ("Already Paid", "Claim_Expired")
    denied_statuses: tuple[str, ...] = ("Denied",)
    promise_statuses: tuple[str, ...] = ("Pending", "Fulfilled", "Broken", "Partially Paid")
    ignored_statuses: tuple[str, ...] = ("", "Terminated")
    # Mobile numbers that mark an unusable contact, compared exactly.
    invalid_mobiles: tuple[str, ...] = ("0", "nan")
    # Chat sender that marks a bot message, compared exactly.
    system_sender: str = "System"

    def __post_init__(self):
        object.__setattr__(self, "start_date", _as_date(self.start_date))
        object.__setattr__(self, "end_date", _as_date(self.end_date))
        if self.start_date > self.end_date:
            raise ValueError(f"start_date {self.start_date} is after end_date {self.end_date}")
        if self.page < 1 or self.page_size < 1:
            raise ValueError("page and page_size must be positive")

    @classmethod
    def for_month(cls, year: int, month: int, **kwargs) -> "ReportRequest":
        start = dt.date(year, month, 1)
        nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
        return cls(start, nxt - dt.timedelta(days=1), **kwargs)

    @property
    def end_exclusive(self) -> dt.date:
        return self.end_date + dt.timedelta(days=1)

    @property
    def lookback_start(self) -> dt.date:
        first = self.start_date.replace(day=1)
        return (first - dt.timedelta(days=1)).replace(day=1)

    @property
    def lookback_end(self) -> dt.date:
        return self.start_date - dt.timedelta(days=1)

    @property
    def days(self) -> list[dt.date]:
        n = (self.end_date - self.start_date).days + 1
        return [self.start_date + dt.timedelta(days=i) for i in range(n)]

    @property
    def promise_or_outcome_statuses(self) -> tuple[str, ...]:
        return self.paid_statuses + self.denied_statuses + self.promise_statuses


# The standard monthly run: June 2026 with May as look-back.
JUNE_2026 = ReportRequest.for_month(2026, 6)
