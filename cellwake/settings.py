"""Parameters for deriving stays, trips and anchors from signalling records."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the cleaning and segmentation rules. All limits are inclusive."""

    max_kmh: float = 300.0
    """A point whose inbound and outbound speeds both exceed this is classified as drift."""
    max_span_s: int = 600
    """A round trip to another cell within this duration is classified as a ping-pong handover."""
    max_gap_s: int = 3600
    """A longer gap between consecutive records ends a visit."""
    min_dwell_s: int = 1200
    """Minimum duration for a visit to count as a stay."""
    max_travel_s: int = 14400
    """Maximum time between two stays for them to be linked by a trip."""

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if value <= 0:
                raise ValueError(f"{name} must be positive, got {value}")


@dataclass(frozen=True)
class AnchorHours:
    """UTC hour ranges (end exclusive) in which a stay must start to count as home or work."""

    night: tuple[int, int] = (20, 7)
    work: tuple[int, int] = (9, 17)

    def __post_init__(self) -> None:
        for name, (start, end) in vars(self).items():
            if not (0 <= start < 24 and 0 <= end <= 24) or start == end:
                raise ValueError(
                    f"{name} must be two different hours, got {start} and {end}"
                )


@dataclass(frozen=True)
class Period:
    """An inclusive range of UTC dates."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(f"period ends on {self.last_day}, before {self.first_day}")


DEFAULT_THRESHOLDS = Thresholds()
DEFAULT_ANCHOR_HOURS = AnchorHours()

STUDY_PERIOD = Period(date(2025, 3, 3), date(2025, 3, 16))
"""Default date range for reports."""

HOLDOUT_START_DATE = date(2025, 3, 13)
"""Models are trained on earlier dates and applied from this date onwards."""
