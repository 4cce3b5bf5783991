"""The ID and start time of a pipeline run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timezone


@dataclass(frozen=True)
class Run:
    """Holds a fixed timestamp for the whole run, so that retried tasks and resumed stages stay consistent.

    A naive datetime is interpreted as UTC.
    """

    started_at: datetime

    def __post_init__(self) -> None:
        timestamp = (
            self.started_at
            if self.started_at.tzinfo
            else self.started_at.replace(tzinfo=timezone.utc)
        )
        object.__setattr__(
            self,
            "started_at",
            timestamp.astimezone(timezone.utc).replace(microsecond=0),
        )

    @classmethod
    def now(cls) -> Run:
        return cls(datetime.now(timezone.utc))

    @property
    def run_id(self) -> str:
        return f"RUN-{self.started_at:%Y%m%d-%H%M%S}"

    @property
    def today(self) -> date:
        return self.started_at.date()
