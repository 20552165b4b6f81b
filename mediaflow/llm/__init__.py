"""Operators that prepare training text: filtering, deduplication, sharding and tokenisation."""
