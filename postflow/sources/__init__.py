"""Sources: stored tables, the topic stream and the raw JSON archive."""

from postflow.sources.archive import json_scan
from postflow.sources.tables import (
    ARCHIVE,
    REQUESTS,
    SERVING,
    TOPIC,
    read_table,
    stream_source,
    table_path,
    table_query,
    topic_stream,
)

__all__ = [
    "json_scan",
    "read_table",
    "table_path",
    "topic_stream",
    "stream_source",
    "table_query",
    "TOPIC",
    "ARCHIVE",
    "SERVING",
    "REQUESTS",
]
