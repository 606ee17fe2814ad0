"""Structured Streaming jobs: the daily campaign rollup, the bandit state and the retargeting list."""
