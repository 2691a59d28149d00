"""Structured Streaming jobs: continuous staging and running monthly volumes."""
