"""A table that holds one row for each key, merged micro-batch by micro-batch.

Keys are dealt to buckets by hash. A merge reads the buckets that the batch touches, picks
each key's newest row and writes those buckets anew, in a folder of the batch's own. A small
version file then names the folder of every bucket; it appears at once and whole, so readers
see the table before or after a merge. A batch that is delivered again after its version was
named changes nothing; one that failed before starts over from the version before it.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.session import list_names, read_text, remove_own, write_text
from postflow.streaming.jobs import latest_by
from postflow.streaming.sinks import sink_id


class KeyedTable:
    """Rows at ``path``, one for each value of ``keys``: the one with the greatest ``order``.

    ``buckets`` is fixed when the table is first written; a bucket should stay below a few
    hundred megabytes, as each merge writes the buckets it touches anew.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys, order, buckets: int = 64):
        self.spark, self.path, self.schema = spark, path, schema
        self.keys, self.order, self.buckets = list(keys), list(order), buckets
        self.values = [f.name for f in schema.fields if f.name not in (*self.keys, *self.order)]
        self.written: set[str] = set()  # folders of this run,
        self.replaced: list[str] = []  # and those of them that the newest version no longer names

    def versions(self) -> list[str]:
        return sorted(list_names(self.spark, f"{self.path}/versions"))

    def _folders(self, version: str | None) -> dict[str, str]:
        return json.loads(read_text(self.spark, f"{self.path}/versions/{version}")) if version else {}

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{f}" for f in folders])

    def read(self) -> DataFrame:
        """The newest version of the table."""
        versions = self.versions()
        return self._rows(list(self._folders(versions[-1] if versions else None).values()))

    def merge(self, batch: DataFrame, batch_id: int, checkpoint: str) -> None:
        """Insert new keys and replace rows by newer ones. ``checkpoint`` tells the batches of
        one stream from those of an earlier one, whose ids started at 0 as well."""
        sink, known = sink_id(checkpoint), self.versions()
        own = [v for v in known if v.split("-")[1] == sink]
        run = own[0].split("-")[0] if own else f"{int(known[-1].split('-')[0]) + 1 if known else 0:06d}"
        version = f"{run}-{sink}-{batch_id:012d}"
        if version in known:
            return
        folders = self._folders(known[-1] if known else None)

        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).alias("bucket")
        newest = latest_by(batch, self.keys, self.order, self.values).persist()
        touched = [str(r.bucket) for r in newest.select(bucket).distinct().collect()]
        stored = self._rows([folders[b] for b in touched if b in folders])
        merged = latest_by(stored.unionByName(newest), self.keys, self.order, self.values).select("*", bucket)
        merged.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/{version}")
        newest.unpersist()
        written = {b: f"{version}/bucket={b}" for b in touched}
        write_text(self.spark, f"{self.path}/versions/{version}", json.dumps(folders | written))

        # Readers of the last version may still be at work, those of earlier ones are not.
        for folder in self.replaced:
            remove_own(self.spark, f"{self.path}/{folder}")
        self.replaced = [folders[b] for b in touched if folders.get(b) in self.written]
        self.written.update(written.values())
