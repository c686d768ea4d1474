"""Structured Streaming jobs. Given only a session and a data folder, each job replays that data."""
