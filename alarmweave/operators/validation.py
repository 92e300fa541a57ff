"""Validation rules and rejection reasons for export records."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column
from pyspark.sql import functions as F

from alarmweave.functions.times import TIME_LENGTH, parse_leading_time
from alarmweave.operators.cleaning import has_excluded_class, has_corrupt_id
from alarmweave.settings import Settings

TOO_SHORT = "too_short"
CORRUPT_ID = "mangled_id"
EXCLUDED_CLASS = "excluded_class"
INVALID_TIME_LENGTH = "time_length"
INVALID_TIME = "invalid_time"
EMPTY_TIME = "empty_time"
OUT_OF_SCOPE = "out_of_scope"

# Malformed records should be investigated; filtered records are well-formed but not relevant to the job.
MALFORMED_REASONS = (TOO_SHORT, INVALID_TIME_LENGTH, INVALID_TIME, EMPTY_TIME)
FILTERED_REASONS = (CORRUPT_ID, EXCLUDED_CLASS, OUT_OF_SCOPE)


class MalformedExportError(ValueError):
    """Raised in strict mode when an export record has too few fields or an unparseable timestamp."""


class EventTimeRule(Enum):
    """Validation rule that a job applies to ``event_time``."""

    EXACT = auto()
    LEADING = auto()
    NON_EMPTY = auto()


@dataclass(frozen=True)
class RecordRequirements:
    """A job's required record fields: the element identifiers, the event time and ``extra_fields``.

    ``cleaned`` controls whether records with corrupt ids or excluded classes are rejected.
    """

    extra_fields: tuple[str, ...]
    time_rule: EventTimeRule
    cleaned: bool = True

    @property
    def fields(self) -> tuple[str, ...]:
        return tuple(
            dict.fromkeys(("int_id", "object_class", "event_time", *self.extra_fields))
        )

    def rejection(self, settings: Settings) -> Column:
        """Return the first rejection reason that applies to a record's field columns, or null if it is valid."""
        last_field = max(self.fields, key=settings.layout.positions.__getitem__)
        reason = F.when(F.col(last_field).isNull(), TOO_SHORT)
        if self.cleaned:
            reason = reason.when(has_corrupt_id(settings.cleaning), CORRUPT_ID)
            reason = reason.when(has_excluded_class(settings.cleaning), EXCLUDED_CLASS)
        event_time = F.col("event_time")
        if self.time_rule is EventTimeRule.NON_EMPTY:
            return reason.when(event_time == "", EMPTY_TIME)
        if self.time_rule is EventTimeRule.EXACT:
            reason = reason.when(
                F.length(event_time) != TIME_LENGTH, INVALID_TIME_LENGTH
            )
        return reason.when(parse_leading_time(event_time).isNull(), INVALID_TIME)
