"""Runnable jobs over a folder of tables: one function of (spark, data_dir)
for each operator. Texts and files are reduced to digests, so that results
of a whole corpus stay small and can be compared between runs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.decontamination import find_benchmark_items
from flightdeck.llm.hash_ring import shard_by_ring
from flightdeck.llm.importance_sampling import draw_like_target
from flightdeck.llm.language_id import predict_languages, train_language_model
from flightdeck.llm.line_dedup import drop_repeated_lines
from flightdeck.llm.near_duplicates import near_duplicates
from flightdeck.llm.pseudonyms import pseudonymise_documents
from flightdeck.llm.seed_extend import remove_repeated_passages
from flightdeck.llm.source_mix import mix_sources
from flightdeck.llm.suffix_buckets import remove_repeated_substrings
from flightdeck.llm.token_alignment import align_tokens, link_agreement
from flightdeck.llm.token_store import read_token_store, write_token_store
from flightdeck.llm.vector_search import top_by_inner_product
from flightdeck.sources.tables import new_work_dir, read_table

TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with pseudonyms in place of personal data. The key is the
    setting spark.flightdeck.pseudonymKey; keep it secret where it matters."""
    key = spark.conf.get("spark.flightdeck.pseudonymKey", "flightdeck")
    return pseudonymise_documents(read_table(spark, data_dir, "documents"), key)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their 4-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), n_words=4, percent=85)


def stored_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents' token ids to a new store under the checkpoint
    folder, read it back, and return each document's place, number of ids and
    their CRC-32. The tokenizer's folder defaults to TOKENIZER_DIR."""
    spark = docs.sparkSession
    store = new_work_dir(spark, "token-store")
    write_token_store(docs, store, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER))
    return read_token_store(spark, store).select(
        "doc_id",
        "start",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a token store of all documents holds for each of them."""
    return stored_tokens(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth, among all others."""
    return top_by_inner_product(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that contain benchmark items, with the items."""
    return find_benchmark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of the documents.
    The others are held out, to measure the accuracy on."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train_language_model(docs.where(~held_out))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that the corpus repeats."""
    kept = remove_repeated_substrings(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 50-word passages of earlier documents."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document gives to a mix of its sources by weight."""
    mix = mix_sources(read_table(spark, data_dir, "documents"))
    return mix.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the lines that many documents share."""
    kept = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in forty shards that differ by one document at
    most. Equal texts go into one shard as far as it has room."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    placed = shard_by_ring(docs, 40, key="text_hash", then_by=("doc_id",))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how often
    the corpus links the same ids. The tokenizers' folder defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(
        read_table(spark, data_dir, "documents"), os.path.join(folder, TOKENIZER), os.path.join(folder, PIECE_TOKENIZER)
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return link_agreement(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A twentieth of the documents, drawn for their likeness to the benchmark's texts."""
    drawn = draw_like_target(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
