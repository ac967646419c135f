"""Structured Streaming jobs. Each takes streaming DataFrames, target tables and a checkpoint."""
