"""The continuous jobs (relay, trends, sentiment, de-duplication) and their sinks."""
