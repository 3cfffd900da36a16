"""Composite jobs: the daily batch refresh, the summary models, incremental merges."""
