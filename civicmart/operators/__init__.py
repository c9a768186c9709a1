"""Reusable DataFrame operators: surrogate ids, folded distinct, lookups, versions, ranks."""
