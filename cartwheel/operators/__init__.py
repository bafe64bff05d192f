"""Distributed operators that Spark has no single built-in for."""

from cartwheel.operators.lineage import checkpointed
from cartwheel.operators.ranking import assign_consecutive_ids, global_rank

__all__ = ["assign_consecutive_ids", "checkpointed", "global_rank"]
