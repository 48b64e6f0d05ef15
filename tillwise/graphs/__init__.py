"""Graph algorithms built on DataFrame joins, for skewed graphs with hubs adjacent to most nodes.

Every algorithm checkpoints its state to scratch storage, so only a few iterations are recomputed
after an executor is lost.
"""
