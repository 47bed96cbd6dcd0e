"""Column builders and small numeric helpers used inside operators."""
