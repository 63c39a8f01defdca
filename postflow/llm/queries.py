"""The operators of this subpackage applied to the stored tables.

Each function takes the session and the folder that holds the tables and returns one row
for each document, page or conversation, unless it says otherwise.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.decontamination import contaminated_documents
from postflow.llm.language_id import identify_languages, train_text_model
from postflow.llm.licenses import find_licenses
from postflow.llm.line_dedup import dedup_lines
from postflow.llm.piece_segmentation import encode, load_pieces
from postflow.llm.quality_rules import clean_by_rules
from postflow.llm.simhash_dedup import near_duplicate_groups
from postflow.llm.substring_dedup import remove_repeated_passages
from postflow.llm.toxicity import ToxicityModel, toxicity, train_toxicity
from postflow.llm.vector_codes import encode_vectors, fit_codebooks
from postflow.session import RunTables

#: Scores from here on count as toxic.
TOXIC_FROM = 0.3


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def held_out(doc_id: Column | str) -> Column:
    """A fixed quarter of the ids, whose labels no model learns from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(4)) == 2


def toxicity_model(spark: SparkSession, base: str) -> ToxicityModel:
    """The tagger fitted on labelled documents that are not held out."""
    labels = table(spark, base, "labels").filter(~held_out("doc_id"))
    return train_toxicity(table(spark, base, "documents"), labels)


def deduplicated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Documents whose repeated and nearly repeated lines stand in one place only."""
    return dedup_lines(table(spark, base, "documents"))


def page_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of each crawled page, with the text model fitted on the documents."""
    return identify_languages(table(spark, base, "pages"), train_text_model(table(spark, base, "documents")))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold benchmark items, verbatim or re-parameterised; no others."""
    return contaminated_documents(table(spark, base, "documents"), table(spark, base, "benchmark"))


def encoded_documents(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Each document's four best piece segmentations, and whether decoding restores it.

    `tokenizers` is the folder with `piece_bpe_32k.model`; by default TOKENIZER_DIR.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    pieces = spark.sparkContext.broadcast(load_pieces(f"{folder}/piece_bpe_32k.model"))
    return table(spark, base, "documents").select("doc_id", encode("text", pieces).alias("best")).select("doc_id", "best.*")


def unrepeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document repeats elsewhere in 35-word windows, and a digest of the rest."""
    cut = remove_repeated_passages(table(spark, base, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "removed")


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Each document's SimHash and the smallest id among its near-duplicates."""
    groups = near_duplicate_groups(table(spark, base, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of each document; `held_out` marks those whose labels were not learned from."""
    docs = table(spark, base, "documents").select("doc_id", toxicity("text", toxicity_model(spark, base)).alias("found"))
    return docs.select(
        "doc_id", held_out("doc_id").alias("held_out"), "found.score",
        (F.col("found.score") >= TOXIC_FROM).cast("int").alias("predicted"), "found.spans",
    )


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """The licences that each document names, and where."""
    return table(spark, base, "documents").select("doc_id", find_licenses("text").alias("licenses"))


def vector_codes(spark: SparkSession, base: str) -> DataFrame:
    """Each embedding as four bytes of code, with its error and that of its whole label."""
    vectors = table(spark, base, "embeddings")
    books = fit_codebooks(vectors)
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    coded, _ = RunTables(spark, "vector_codes").cut(
        encode_vectors(vectors, books).select("vec_id", "label", code.alias("code"), F.col("code_error").alias("error"))
    )
    of_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(of_label, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def rule_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """What the cleaning rules count in each document, and whether they keep it."""
    return clean_by_rules(table(spark, base, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_kept_words", "faults",
    )
