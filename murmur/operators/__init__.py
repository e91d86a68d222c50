"""Reusable DataFrame operators: de-duplication, counting, ranking, history, sessions, graphs, sketches and snapshots."""
