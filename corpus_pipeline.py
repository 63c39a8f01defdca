"""From raw documents to piece ids: five stages, each on what the one before it kept.

A stage takes the session, the documents so far and the folder with the tables, and
returns a DataFrame that is written and read again before the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.decontamination import drop_contaminated
from postflow.llm.line_dedup import dedup_lines
from postflow.llm.piece_segmentation import encode, load_pieces
from postflow.llm.queries import TOXIC_FROM, table, toxicity_model
from postflow.llm.simhash_dedup import drop_near_duplicates
from postflow.llm.toxicity import toxicity
from postflow.session import RunTables


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the toxicity tagger does not reject."""
    return docs.filter(toxicity("text", toxicity_model(spark, base))["score"] < TOXIC_FROM)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, each repeated line kept in one of them only; n_chars follows the text."""
    return dedup_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, table(spark, base, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents with their piece ids and alternative segmentations."""
    pieces = spark.sparkContext.broadcast(load_pieces(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"))
    return docs.withColumn("pieces", encode("text", pieces))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents below `base`."""
    tables, docs = RunTables(spark, "corpus_pipeline"), table(spark, base, "documents")
    for _, stage in STAGES:
        docs, _ = tables.cut(stage(spark, docs, base))
    return docs
