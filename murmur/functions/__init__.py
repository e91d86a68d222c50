"""Column expressions: text handling, topic matching and sentiment scoring."""
