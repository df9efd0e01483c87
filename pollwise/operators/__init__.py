"""DataFrame operators over the landed telemetry tables."""
