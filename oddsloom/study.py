"""Configuration for a churn study."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from oddsloom.functions.times import DAY_MS, epoch_ms, whole_days


@dataclass(frozen=True)
class StudyConfig:
    """The study's as-of date and its thresholds for classifying users as established, inactive or long gone.

    Days are whole 24-hour periods, counted back from 00:00 UTC on ``as_of``.
    """

    as_of: date = date(2024, 7, 6)
    windows: tuple[int, ...] = (7, 30)
    established_after_days: int = 30
    inactive_after_days: int = 30
    gone_from_days: int = 120
    streak_gap_ms: int = DAY_MS
    long_streak_days: int = 7
    outlier_sigmas: float = 3.0
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            not self.windows
            or min(self.windows) < 1
            or len(set(self.windows)) < len(self.windows)
        ):
            raise ValueError(
                f"windows must be distinct positive day counts, got {self.windows}"
            )
        if self.streak_gap_ms < 1:
            raise ValueError(
                f"streak_gap_ms must be positive, got {self.streak_gap_ms}"
            )

    @property
    def as_of_ms(self) -> int:
        """The as-of timestamp in epoch milliseconds."""
        return epoch_ms(self.as_of)

    def days_since(self, time_expr: str) -> str:
        """Return SQL for the whole days from ``time_expr`` to the as-of timestamp; negative for later times."""
        return whole_days(f"{self.as_of_ms}L - {time_expr}")

    def is_inactive(self, idle_days: str = "daysSinceLastBet") -> str:
        """Return a SQL predicate for users idle long enough to count as churned."""
        return f"({idle_days} > {self.inactive_after_days})"

    def is_active_member(self, tenure_days: str, idle_days: str) -> str:
        """Return a SQL predicate for established users who are still active."""
        return (
            f"({tenure_days} > {self.established_after_days}"
            f" AND {idle_days} < {self.inactive_after_days})"
        )

    def is_inactive_member(self, idle_days: str) -> str:
        """Return a SQL predicate for users who churned recently enough to be useful for training."""
        return (
            f"({self.is_inactive(idle_days)} AND {idle_days} < {self.gone_from_days})"
        )

    def in_cohort(
        self,
        tenure_days: str = "daysSinceFirstBet",
        idle_days: str = "daysSinceLastBet",
    ) -> str:
        """Return a SQL predicate for the cohort. Users idle for exactly ``inactive_after_days`` are excluded."""
        is_active = self.is_active_member(tenure_days, idle_days)
        return f"({is_active} OR {self.is_inactive_member(idle_days)})"


DEFAULT_STUDY = StudyConfig()
