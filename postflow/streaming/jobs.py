"""Running streaming queries to completion and the stateful stream operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from postflow.streaming.sinks import batch_partition_writer


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Start a query that processes everything available, then stops.

    A failed micro-batch (a failed write included) raises here.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
    return query


def run_into_batches(
    stream: DataFrame, path: str, checkpoint: str, output_mode: str = "append"
) -> StreamingQuery:
    """Run ``stream`` until caught up, storing each micro-batch replay-safely at ``path``."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        batch_partition_writer(path, checkpoint)
    )
    return run_until_caught_up(writer, checkpoint)


def run_into_table(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Run ``stream`` until caught up, appending it to the Parquet table at ``path``.

    The table has the stream's columns and no others. The sink's log of finished batches
    keeps a batch that is delivered again from being added twice.
    """
    return run_until_caught_up(stream.writeStream.format("parquet").option("path", path), checkpoint)


def latest_by(df: DataFrame, keys, order_cols, value_cols, direction: str = "max") -> DataFrame:
    """Per key, the values of the row with the greatest (or least) ``order_cols``.

    A partial aggregate, so hot keys are combined map-side; on a stream it keeps
    one row of state per key and gives the same result in any arrival order.
    """
    pick = F.max if direction == "max" else F.min
    ordered = F.struct(*order_cols, *value_cols)
    picked = df.groupBy(*keys).agg(pick(ordered).alias("_pick"))
    return picked.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in (*order_cols, *value_cols)])
