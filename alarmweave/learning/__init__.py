"""Models trained on alarms and operator feedback."""
