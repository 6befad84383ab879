"""Structured Streaming jobs: usage rollup and ticket facts, both restartable."""
