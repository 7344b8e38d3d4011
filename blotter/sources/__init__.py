"""Readers of the feed and of tables, and the snapshot sink every job publishes to."""

from blotter.sources.tables import SnapshotTable, path_exists, publish, publish_view, read_table

__all__ = ["SnapshotTable", "path_exists", "publish", "publish_view", "read_table"]
