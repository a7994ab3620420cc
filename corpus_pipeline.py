"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before it kept, written as Parquet
in between, and applies one operator of :mod:`flightdeck.llm`. All but the
last return rows with the columns of the documents. They go by the place of a
row in its file, so ids may be null or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.decontamination import find_benchmark_items
from flightdeck.llm.jobs import stored_tokens
from flightdeck.llm.language_id import UNKNOWN, predict_languages, train_language_model
from flightdeck.llm.near_duplicates import near_duplicates
from flightdeck.llm.source_mix import mix_sources
from flightdeck.sources.tables import new_work_dir, read_table


def _with_rows(docs: DataFrame) -> DataFrame:
    """Add ``_row``, which no two rows of stored documents share. It sorts by
    id, null last, and then by what the row holds."""
    row = F.struct(
        F.col("doc_id").isNull().alias("missing"),
        F.col("doc_id").alias("doc_id"),
        F.xxhash64(*docs.columns).alias("content"),
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("place"),
    )
    return docs.select("*", row.alias("_row"))


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows that are not among the dropped ones. These are few and are
    written first, so that Spark knows their size and can leave the texts of
    the others where they are."""
    folder = new_work_dir(rows.sparkSession, "dropped")
    dropped.select("_row").distinct().write.parquet(f"{folder}/rows")
    return rows.join(rows.sparkSession.read.parquet(f"{folder}/rows"), "_row", "left_anti").drop("_row")


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without a letter."""
    model = train_language_model(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = _with_rows(docs)
    found = predict_languages(rows, model, id_column="_row").where(F.col("lang_pred") == UNKNOWN)
    return _without(rows, found)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    rows = _with_rows(docs)
    first = near_duplicates(rows, id_column="_row", n_words=5, percent=80).where("_row = component_id")
    return rows.join(first.select("_row"), "_row", "left_semi").select(docs.columns)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark table."""
    rows = _with_rows(docs)
    found = find_benchmark_items(rows, read_table(spark, data_dir, "benchmark"), id_column="_row")
    return _without(rows, found)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents until the sources have their target weights."""
    rows = _with_rows(docs)
    copies = mix_sources(rows, row_column="_row").where("copies > 0").select("_row", F.col("copies").alias("_copies"))
    return (
        rows.join(copies, "_row")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(docs.columns)
    )


def store_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token store and return what it holds for each document."""
    return stored_tokens(docs)


STAGES = [
    ("language ID", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("source mix", mix),
    ("token store", store_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
