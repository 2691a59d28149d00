"""Reusable DataFrame operators: dedup, keyed merges, surrogate keys, checks."""

from tessera.operators.dedup import (
    keep_first,
    keep_largest,
    keep_latest,
    keep_smallest,
    latest_value_per_key,
    most_frequent_per_key,
)
from tessera.operators.merge import assign_surrogate_keys, insert_if_absent, upsert

__all__ = [
    "assign_surrogate_keys",
     "insert_if_absent", "keep_first",
    "keep_largest", "keep_latest", "keep_smallest", "latest_value_per_key",
    "most_frequent_per_key", "upsert",
]
