"""Near-duplicate detection: a Jaccard self-join on word n-grams, using a MinHash LSH forest."""

from hourlake.llm.near_duplicates.classes import (
    near_duplicate_classes,
    remove_near_duplicates,
)
from hourlake.llm.near_duplicates.forest import Forest

__all__ = ["Forest", "near_duplicate_classes", "remove_near_duplicates"]
