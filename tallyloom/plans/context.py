"""Run parameters shared by the jobs of one migration load."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from ..functions.dates import months_before


@dataclass(frozen=True)
class RunContext:
    """Parameters of one load. ``as_of`` is fixed per run so reruns give the same rows."""

    as_of: dt.datetime = dt.datetime(2024, 6, 30, 12, 0)
    load_id: int = 1
    session_id: int = 1
    creator: str = "migration"
    creation_status_id: int = 1
    close_months: int = 13
    pay_months: int = 6
    extra: dict = field(default_factory=dict)

    @property
    def close_limit(self) -> dt.datetime:
        return months_before(self.as_of, self.close_months)

    @property
    def pay_limit(self) -> dt.datetime:
        return months_before(self.as_of, self.pay_months)


DEFAULT_CONTEXT = RunContext()
