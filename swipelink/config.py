"""Settings of a linkage run."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

# The desk entries that the card programme pays for.
ELIGIBLE_ENTRY_VALUES = {"card": "Priority Pass", "type": "Main Passenger"}

# A name score from which a match is trusted as evidence for other conclusions.
HIGH_CONFIDENCE_SCORE = 90.0


class Weights(NamedTuple):
    """Shares of the three similarities in the name score."""

    token_set: float = 0.5
    token_sort: float = 0.3
    partial: float = 0.2


@dataclass(frozen=True)
class Band:
    """How far apart in time an entry and a visit may be, both ends included."""

    minutes: int = 15
    same_day: bool = True

    def __post_init__(self) -> None:
        if self.minutes < 1:
            raise ValueError(f"a band is at least one minute wide: {self}")

    @property
    def seconds(self) -> int:
        return self.minutes * 60

    def require_same_day(self, job: str) -> None:
        """Refuse a band that crosses midnight on behalf of the named job."""
        if not self.same_day:
            raise ValueError(
                f"{job} works day by day, so the band must stop at midnight"
            )


@dataclass(frozen=True)
class MatchRule:
    """Which visits are candidates for an entry, and the name score that accepts one."""

    band: Band = Band()
    threshold: float = 62.0
    weights: Weights = Weights()

    def __post_init__(self) -> None:
        if min(self.weights) < 0:
            raise ValueError(f"weights must not be negative: {self.weights}")

    def with_threshold(self, threshold: float) -> MatchRule:
        return replace(self, threshold=threshold)

    def with_band(self, band: Band) -> MatchRule:
        return replace(self, band=band)


@dataclass(frozen=True)
class LinkConfig:
    """Everything that decides the result of a run.

    Attributes:
        year: The calendar year to link, or None for all years.
        eligibility: Column values that an entry must have. Ignored for a log that lacks one of the columns.
        rule: How people are matched.
        site_threshold: The token-sort score from which two site names are the same site.
        time_zone: The desk's clock. Visit times that denote an instant (epoch numbers, zoned timestamps,
            text with an offset) are moved onto it. The session's time zone is never used.
    """

    year: int | None = 2025
    eligibility: Mapping[str, str] = field(
        default_factory=ELIGIBLE_ENTRY_VALUES.copy, hash=False
    )
    rule: MatchRule = MatchRule()
    site_threshold: float = 85.0
    time_zone: str = "UTC"

    def for_year(self, year: int | None) -> LinkConfig:
        return replace(self, year=year)


DEFAULT_CONFIG = LinkConfig()
DEFAULT_RULE = DEFAULT_CONFIG.rule
