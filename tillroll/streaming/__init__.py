"""Structured Streaming jobs with exactly-once sinks, and a runner that starts them by name."""
