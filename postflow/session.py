"""Where jobs keep their checkpoints, outputs and intermediate tables.

Everything a job writes goes below the session's ``spark.checkpoint.dir`` (a shared
folder on a cluster), in a fresh subfolder per run. A session that runs on this machine
alone may leave the setting out; a temporary folder is then created and set.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Makes Spark delete a query's shuffle files once the query has ended.
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    If none is set, a local session gets a new temporary folder. On a cluster each
    executor would write to its own disk there, so that is an error.
    """
    root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if re.fullmatch(r"local(\[.*\])?", master) is None:
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors of {master} share")
        root = tempfile.mkdtemp(prefix="postflow-")
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/postflow/{job}/{uuid.uuid4().hex}"


def home_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder that every run of ``job`` over ``source`` shares, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/postflow/{job}/{hashlib.sha1(source.encode()).hexdigest()[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe name that no earlier run used."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (any Hadoop URI)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and is a folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, hidden ones left out; none if there is no such folder."""
    fs, folder = _file_system(spark, path)
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    return [name for name in names if not name.startswith((".", "_"))]


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file, whole."""
    fs, file = _file_system(spark, path)
    stream = fs.open(file)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small text file, which appears whole."""
    fs, file = _file_system(spark, path)
    _, part = _file_system(spark, f"{file.getParent()}/_{file.getName()}.{uuid.uuid4().hex}")
    stream = fs.create(part)
    stream.write(bytearray(text.encode()))
    stream.close()
    if not fs.rename(part, file):
        raise FileExistsError(path)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (such as a superseded iteration round).

    Only for paths a job made itself in the same run; never for inputs, outputs
    named by the caller, or anything found in the data.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


class RunTables:
    """Intermediate tables of one run, written below the shared checkpoint folder.

    ``cut`` materialises a DataFrame as a table and reads it back: a fresh scan
    carries no plan history, so long iterations neither grow their plans nor
    recompute earlier rounds, and a lost executor costs no finished table. Spark is
    told to delete the shuffle files behind a table once it is written, not only when the
    driver happens to collect garbage. ``drop`` deletes tables of this run that no
    longer feed anything.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = run_dir(spark, job)
        self.count = 0

    def cut(self, df: DataFrame) -> tuple[DataFrame, str]:
        self.count += 1
        path = f"{self.root}/{self.count:05d}"
        before = self.spark.conf.get(CLEANUP_CONF, None)
        self.spark.conf.set(CLEANUP_CONF, "true")
        try:
            df.write.parquet(path)
        finally:
            if before is None:
                self.spark.conf.unset(CLEANUP_CONF)
            else:
                self.spark.conf.set(CLEANUP_CONF, before)
        return self.spark.read.schema(df.schema).parquet(path), path

    def drop(self, *paths: str | None) -> None:
        for path in paths:
            if path is not None:
                remove_own(self.spark, path)
