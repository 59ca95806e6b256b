"""Structured Streaming jobs: hourly consent metrics, hourly pickups and
low-stock alerts, each with an event-time watermark and a checkpoint."""
