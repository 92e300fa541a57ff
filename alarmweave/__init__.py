"""Find network elements with correlated alarms using Spark."""

from alarmweave.settings import BucketGrid, Cleaning, ExportLayout, LinkRule, Settings

__all__ = ["BucketGrid", "Cleaning", "ExportLayout", "LinkRule", "Settings"]
