"""Structured Streaming jobs over arriving ledger lines."""

__all__ = [
]
