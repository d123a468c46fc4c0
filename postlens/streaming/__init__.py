"""Structured Streaming jobs. Each can be restarted from its checkpoint without data loss or duplicates."""
