"""Reusable DataFrame operators: routing, joins, combiners and top-k, windows and sessions, user code."""
