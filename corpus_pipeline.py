"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import jobs, language_id, packing, secret_scan, simhash, source_mix
from tessera.session import limit_batches, written


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set each document's language to the one with the largest share; only texts in none are left out."""
    limit_batches(spark)
    models = language_id.learn_languages(docs)
    found = language_id.identify_languages(docs, models)
    return found.where(F.col("lang_pred") != language_id.UNDETERMINED).withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    limit_batches(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask; every document stays."""
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return secret_scan.mask_secrets(docs).withColumn("n_chars", length).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents by epochs until layouts and languages reach their target weights."""
    sized = docs.withColumns({
        "domain": source_mix.text_layout(F.col("text")), "tokens": source_mix.count_words(F.col("text"))})
    return source_mix.mix_sources(sized, weights=jobs.MIX_WEIGHTS).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, each piece with its sequence of 4096 tokens and its place there."""
    limit_batches(spark)
    return packing.pack_documents(docs, jobs.tokenizer_path(), capacity=4096, end_id=1)


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_duplicates", drop_near_duplicates),
    ("mask_secrets", mask_secrets),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
