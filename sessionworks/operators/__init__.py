"""Reusable DataFrame operators."""

from sessionworks.operators.diff import table_diff
from sessionworks.operators.quality import validate_table
from sessionworks.operators.versions import latest_per_key

__all__ = ["latest_per_key", "table_diff", "validate_table"]
