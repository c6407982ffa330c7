"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes what the one before kept and returns a DataFrame; all but the last return
the columns of ``documents``. The result of a stage is written as Parquet and read again,
so a lost executor costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from giftmart.llm import line_dedup, packing, quality_classifier, quality_rules, shingle_join
from giftmart.llm.columns import columns_of
from giftmart.llm.jobs import WORD_VOCABULARY, documents, tokenizer
from giftmart.session import run_dir


def beside_text(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What a step leaves of the documents; columns other than doc_id and text pass it under names that no step uses."""
    aside = {name: f"own column {i}" for i, name in enumerate(docs.columns) if name not in ("doc_id", "text")}
    left = step(docs.withColumnsRenamed(aside))
    return left.select(*[F.col(f"`{aside.get(name, name)}`").alias(name) for name in docs.columns])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the weakly supervised quality classifier rejects, null and blank texts among them."""
    return beside_text(docs, lambda rows: quality_classifier.classify(rows).where("accepted"))


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule; a text with fewer than 50 words, or null, does."""
    return beside_text(docs, lambda rows: quality_rules.apply_rules(rows).where("kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that an earlier document holds; documents without any text left go.

    Of rows that share a doc_id, the one with the longest text stays. Rows without one are documents of their own.
    """
    same_id = Window.partitionBy("doc_id", "_own").orderBy(F.desc(F.length("text")), "text")

    def step(rows: DataFrame) -> DataFrame:
        cut = line_dedup.drop_repeated_lines(rows).where(F.col("text").rlike(r"\S"))
        return (cut.withColumn("_own", F.when(F.col("doc_id").isNull(), F.expr("uuid()")))
                .withColumn("_copy", F.row_number().over(same_id)).where("_copy = 1"))

    return beside_text(docs, step).withColumn("n_chars", F.length("text").cast("long")).select(*columns_of(docs))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and all without an id."""
    copies = shingle_join.near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*columns_of(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the remaining documents and pack them into sequences of 4,096 tokens; a null text is its end token alone."""
    return packing.pack_pieces(packing.cut_pieces(docs, tokenizer(WORD_VOCABULARY)), capacity=4096)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("quality_rules", keep_by_rules),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    folder, docs = run_dir(spark, "corpus"), documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
