"""Batch jobs that read stored input, transform it and write the output."""
