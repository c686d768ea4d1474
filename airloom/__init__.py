"""Batch and streaming analytics for fleets of indoor sensor boards, on Apache Spark."""

__version__ = "0.1.0"
