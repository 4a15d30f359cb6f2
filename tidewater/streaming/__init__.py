"""Structured Streaming forms of the jobs: topic streams, change-log and snapshot sinks, stateful panes."""
