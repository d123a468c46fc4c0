"""Sentiment models and hooks for running user-supplied language models on the executors."""
