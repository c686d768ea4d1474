"""Jobs that fit a model to the telemetry and apply it."""
