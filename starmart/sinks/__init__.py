"""Writers: staging snapshots, whole-table replacement and publishing a set of tables."""

from starmart.sinks.tables import publish_tables, replace_table, stage_snapshot

__all__ = ["publish_tables", "replace_table", "stage_snapshot"]
