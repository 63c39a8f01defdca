"""Appending a stream to a JDBC table, each row once.

A micro-batch is first written to a staging table, where every row carries a number. One
transaction then moves it into the target and notes the batch in a ledger. So a batch that is
delivered again is found in the ledger and skipped, and rows that a repeated task wrote twice
into the staging table arrive once. The target needs no column of its own for this.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.streaming.sinks import sink_id

ROW, COPY = "_row", "_copy"


def quoted(name: str, mark: str = '"') -> str:
    """An identifier as SQL takes it, whatever characters it has."""
    return mark + name.replace(mark, mark * 2) + mark


def beside(table: str, suffix: str, mark: str = '"') -> str:
    """A table name for our own use in the schema of ``table`` (``name``, ``schema.name``, either
    part quoted or not)."""
    return f"{table[:-1]}{suffix}{mark}" if table.endswith(mark) else f"{table}{suffix}"


def move_sql(table: str, staging: str, columns, mark: str = '"') -> str:
    """Copy each numbered row of the staging table into the target once. Target columns that
    the batch lacks get their default."""
    names = ", ".join(quoted(c, mark) for c in columns)
    row, copy = quoted(ROW, mark), quoted(COPY, mark)
    return (
        f"INSERT INTO {table} ({names}) SELECT {names} FROM (SELECT {names}, ROW_NUMBER() OVER "
        f"(PARTITION BY {row} ORDER BY {row}) AS {copy} FROM {staging}) staged WHERE {copy} = 1"
    )


def known_sql(ledger: str, mark: str = '"') -> str:
    """How often the ledger names a sink and batch."""
    return f"SELECT COUNT(*) FROM {ledger} WHERE {quoted('sink', mark)} = ? AND {quoted('batch', mark)} = ?"


def note_sql(ledger: str, mark: str = '"') -> str:
    return f"INSERT INTO {ledger} ({quoted('sink', mark)}, {quoted('batch', mark)}) VALUES (?, ?)"


def jdbc_batch_writer(url: str, table: str, checkpoint: str, mark: str = '"', **options):
    """``foreachBatch`` function appending each micro-batch to the JDBC table ``table`` once.

    ``table`` may name a schema. A missing table is created with the batch's columns; an
    existing one keeps its own, and must have those of the batch. ``mark`` is the database's
    quotation mark for identifiers. Beside the target stand two tables of this sink, named
    after it: ``<table>_stage_<sink>`` and ``<table>_batches``. The last step runs on the Spark
    driver, but moves no rows through it.
    """
    sink = sink_id(checkpoint)
    staging, ledger = beside(table, f"_stage_{sink}", mark), beside(table, "_batches", mark)

    def store(rows: DataFrame, name: str, mode: str = "append") -> None:
        rows.write.format("jdbc").mode(mode).options(**options).option("url", url).option("dbtable", name).save()

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Appending no rows creates a table if there is none and leaves it alone otherwise.
        store(batch.limit(0), table)
        store(spark.createDataFrame([], "sink string, batch long"), ledger)
        store(batch.withColumn(ROW, F.monotonically_increasing_id()), staging, "overwrite")

        jvm = spark.sparkContext._jvm
        properties = jvm.java.util.Properties()
        for key, value in options.items():
            properties.setProperty(key, str(value))
        connection = jvm.java.sql.DriverManager.getConnection(url, properties)

        def of_batch(sql: str):
            statement = connection.prepareStatement(sql)
            statement.setString(1, sink)
            statement.setLong(2, batch_id)
            return statement

        try:
            connection.setAutoCommit(False)
            found = of_batch(known_sql(ledger, mark)).executeQuery()
            found.next()
            if not found.getLong(1):
                connection.createStatement().executeUpdate(move_sql(table, staging, batch.columns, mark))
                of_batch(note_sql(ledger, mark)).executeUpdate()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    return write


def jdbc_sink(df: DataFrame, url: str, table: str, checkpoint: str, **options):
    """Start appending a stream to a JDBC table, each row once (see ``jdbc_batch_writer``)."""
    return (
        df.writeStream.outputMode("append")
        .foreachBatch(jdbc_batch_writer(url, table, checkpoint, **options))
        .option("checkpointLocation", checkpoint)
        .start()
    )
