"""Settings for reading, cleaning and linking alarms."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, time, timedelta

MINUTES_PER_DAY = 24 * 60

# Zero-based position of each named field in an export record.
FIELD_POSITIONS = {
    "int_id": 13,
    "object_class": 14,
    "event_time": 17,
    "clear_time": 18,
    "severity": 37,
    "alarm_type": 56,
    "title": 58,
    "alarm_text": 63,
    "maker": 125,
    "standard_name": 133,
    "standard_alarm_id": 134,
    "eqp_id": 153,
    "eqp_object_class": 154,
    "district": 156,
    "site": 157,
    "ne_name": 174,
}

# Operator-facing alarm fields, in report column order.
DETAIL_FIELDS = (
    "event_time",
    "title",
    "clear_time",
    "alarm_text",
    "standard_alarm_id",
    "standard_name",
    "district",
    "site",
    "ne_name",
    "alarm_type",
    "severity",
    "eqp_id",
    "eqp_object_class",
    "maker",
)


@dataclass(frozen=True)
class ExportLayout:
    """Delimiters and field positions used to parse an export file."""

    record_terminator: str = "\\ |\n"
    field_separator: str = "_|"
    positions: Mapping[str, int] = field(default_factory=FIELD_POSITIONS.copy)

    def __post_init__(self) -> None:
        for delimiter in (self.record_terminator, self.field_separator):
            if not delimiter or any(
                delimiter.endswith(delimiter[:length])
                for length in range(1, len(delimiter))
            ):
                raise ValueError(
                    f"{delimiter!r} cannot delimit text: it is empty or can overlap itself"
                )


@dataclass(frozen=True)
class Cleaning:
    """Element exclusion rules, and the two object classes compared by the low/high analyses."""

    # Spreadsheets convert ids to scientific notation (1.23457E+09), which no longer identifies an element.
    mangled_id_mark: str = "E"
    excluded_classes: tuple[str, ...] = ("150111",)
    low_class: str = "706"
    high_class: str = "10011"


@dataclass(frozen=True)
class BucketGrid:
    """Fixed-width time buckets, aligned to midnight; bucket 0 contains ``anchor``.

    ``day_of_year`` selects the legacy numbering, which ignores the year and so wraps around every
    1 January. It exists to reproduce results that were computed with it.
    """

    anchor: datetime = datetime(2014, 11, 3)
    minutes: int = 10
    day_of_year: bool = False

    def __post_init__(self) -> None:
        if self.minutes < 1 or MINUTES_PER_DAY % self.minutes:
            raise ValueError(
                f"a bucket must divide the day, which {self.minutes} minutes do not"
            )

    @property
    def seconds(self) -> int:
        return self.minutes * 60

    @property
    def per_day(self) -> int:
        return MINUTES_PER_DAY // self.minutes

    @property
    def midnight(self) -> datetime:
        """The start of the anchor's day."""
        return datetime.combine(self.anchor.date(), time.min)

    @property
    def origin(self) -> datetime:
        """The start time of bucket 0."""
        return self.anchor - (self.anchor - self.midnight) % timedelta(
            minutes=self.minutes
        )


@dataclass(frozen=True)
class LinkRule:
    """Criteria for linking two elements.

    Both need ``min_heads`` to ``max_heads`` run heads (the size band), the relative difference of their head
    counts must be below ``size_tolerance``, and the Jaccard coefficient of their head sets must exceed
    ``threshold``.
    """

    min_heads: int = 11
    max_heads: int = 49
    size_tolerance: float = 0.2
    threshold: float = 0.4

    def __post_init__(self) -> None:
        if not 1 <= self.min_heads <= self.max_heads:
            raise ValueError("the size band needs 1 <= min_heads <= max_heads")
        if not 0 < self.size_tolerance <= 1:
            raise ValueError("size_tolerance must be above 0 and at most 1")
        if not 0 <= self.threshold < 1:
            raise ValueError("threshold must be at least 0 and below 1")


@dataclass(frozen=True)
class Settings:
    """All settings for a run."""

    layout: ExportLayout = field(default_factory=ExportLayout)
    cleaning: Cleaning = Cleaning()
    grid: BucketGrid = BucketGrid()
    rule: LinkRule = LinkRule()


DEFAULTS = Settings()
