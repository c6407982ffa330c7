"""The operators applied to the tables of a data folder, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from giftmart.llm import (bit_slices, conversation_trie, license_scan, line_dedup, packing, piece_codec, quality_classifier, quality_rules,
                          shingle_join, token_alignment, token_counts, token_files, vector_search)
from giftmart.session import run_dir
from giftmart.sources.tables import table_path

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def tokenizer(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the TOKENIZER_DIR variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4,096 tokens."""
    counted = token_counts.with_token_counts(documents(spark, data_dir), tokenizer(PIECE_MODEL))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their places in training sequences of 4,096 tokens."""
    pieces = packing.cut_pieces(documents(spark, data_dir), tokenizer(WORD_VOCABULARY))
    return packing.pack_pieces(pieces, capacity=4096).withColumn("length", F.col("length").cast("long"))


def store_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token-id files and report what the files give back."""
    files = token_files.write_token_files(documents(spark, data_dir), tokenizer(WORD_VOCABULARY),
                                          run_dir(spark, "token-ids"))
    return (token_files.read_token_files(spark, files)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    coded = piece_codec.with_pieces(documents(spark, data_dir), tokenizer(PIECE_MODEL))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingle sets are at least 90 % alike."""
    return shingle_join.near_duplicates(documents(spark, data_dir), words=3, percent=90)


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document before and after removing those that other documents hold."""
    cut = line_dedup.drop_repeated_lines(documents(spark, data_dir))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def judge_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and the rules it breaks."""
    return quality_rules.apply_rules(documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document and whether it is accepted."""
    return quality_classifier.classify(documents(spark, data_dir)).select("doc_id", "quality", "accepted")


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and labels of every document."""
    return license_scan.scan_licenses(documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, searched among all."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return vector_search.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def search_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product with every fiftieth one, searched among all."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return bit_slices.top_products(vectors, vectors.where("vec_id % 50 = 0"), k=5, scale=256)


def align_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies fall together in every document, and how common their links are."""
    files, folder = (tokenizer(BYTE_VOCABULARY), tokenizer(PIECE_MODEL)), run_dir(spark, "token-alignment")
    of_text = documents(spark, data_dir).select("doc_id", token_alignment.aligned(F.col("text"), *files).alias("of"))
    digest = F.when(F.col("of.n_a") > 0, F.sha2("of.groups", 256)).otherwise("")
    of_text.select("doc_id", "of.*", digest.alias("groups_sha256")).drop("groups").write.parquet(folder)
    return token_alignment.with_link_counts(spark.read.parquet(folder), *files)


def share_conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix trie of all conversations, rebuilt so that neighbours share their opening turns."""
    folder = run_dir(spark, "conversation-turns")
    conversations = spark.read.parquet(table_path(data_dir, "conversations"))
    conversation_trie.ordered_turns(conversations).write.parquet(folder)
    return conversation_trie.prefix_trie(*conversation_trie.share_openings(spark.read.parquet(folder)))
