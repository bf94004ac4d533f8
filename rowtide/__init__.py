"""Change data capture on Spark: from row changes to topics, change logs and current-state tables."""

from rowtide.model import TableSpec

__all__ = ["TableSpec"]
