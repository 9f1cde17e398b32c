"""Re-export the warehouse's Bloom filter helpers for the corpus operators."""

from retailmart.operators.bloom import MAX_BLOCKS, split_by_keys

__all__ = ["MAX_BLOCKS", "split_by_keys"]
