"""Replay-safe streaming sinks and helpers to run a stream until it has caught up."""

from postflow.streaming.jdbc import jdbc_batch_writer, jdbc_sink
from postflow.streaming.jobs import latest_by, run_into_batches, run_into_table, run_until_caught_up
from postflow.streaming.keyed_table import KeyedTable
from postflow.streaming.sinks import (
    archive_raw,
    batch_partition_writer,
    changelog_writer,
    compact_changelog,
    console_sink,
    read_appended,
    read_batches,
    read_changelog,
)

__all__ = [name for name in dir() if not name.startswith("_")]
