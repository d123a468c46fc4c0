"""Readers and writers for CSV exports, word lists, stored posts and the shared working directory."""
