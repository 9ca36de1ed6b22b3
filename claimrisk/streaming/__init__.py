"""Structured Streaming jobs that keep claims tables and totals current."""
