"""Runnable jobs: each takes (spark, path) and returns a DataFrame."""
