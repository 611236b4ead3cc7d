"""Approximate nearest neighbour search using learned partitions (Dong et al., ICLR 2020)."""
