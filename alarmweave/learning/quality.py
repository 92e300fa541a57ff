"""Logging of model evaluation metrics on held-out data."""

from __future__ import annotations

import logging
import sys

log = logging.getLogger(__name__)
log.setLevel(logging.INFO)


def log_metric(model_name: str, metric_name: str, value: float | None) -> None:
    """Log the metric, or write it to standard error if the application has not configured logging."""
    message = f"{model_name}: {metric_name} is {'undefined' if value is None else format(value, '.4f')}"
    if log.hasHandlers():
        log.info(message)
    else:
        print(message, file=sys.stderr)
