"""The corpus operators applied to a folder of tables.

Each job takes (spark, data_dir), reads the whole ``documents``, ``embeddings``
or ``labels`` table there and returns a DataFrame of digests: ids, positions,
checksums and groups rather than texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    collocations,
    embedding_dedup,
    language_id,
    license_scan,
    neighbours,
    packing,
    periodic_runs,
    repeated_passages,
    secret_scan,
    sharding,
    simhash,
    source_mix,
    toxicity,
)
from tessera.llm.groups import stored

SHARDS = 24
# Target shares of the training mix. Sources within a language keep their own proportions.
MIX_WEIGHTS = {
    "domain": {"prose": 0.95, "table": 0.05},
    "lang": {"en": 0.58, "de": 0.14, "fr": 0.14, "es": 0.14},
}


def tokenizer_path(folder: str | None = None) -> str:
    """The word-level BPE vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _unsigned_crc(text: Column) -> Column:
    return F.crc32(F.coalesce(text, F.lit("").cast("binary")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document and the group of near duplicates it belongs to."""
    found = simhash.simhash_components(_read(spark, data_dir, "documents"), shingle_words=4, radius=4)
    return found.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in training sequences of 4096 tokens."""
    pieces = packing.token_pieces(_read(spark, data_dir, "documents"), tokenizer_path(), capacity=4096, end_id=1)
    return packing.pack_pieces(stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")), capacity=4096)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of each document: counts by known format, and all their spans."""
    found = secret_scan.find_secrets(_read(spark, data_dir, "documents").select("doc_id", "text"))
    found = found.select("doc_id", F.transform("secrets", lambda s: s.dropFields("match")).alias("secrets"))
    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id",
        *[F.size(F.filter("secrets", _of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in secret_scan.FORMATS],
        F.sha2(secret_scan.span_list(known).cast("binary"), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("secrets")).alias("spans"),
    )


def _of_kind(kind: str):
    return lambda span: span["kind"] == kind


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document among 24 shards, and its shard if one more is added."""
    text = F.col("text").cast("binary")
    rows = _read(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        _unsigned_crc(text).alias("text_crc32"), F.lit("key").alias("law"))
    placed = sharding.assign_shards(stored(rows), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents, once per epoch, of a training mix with target weights by layout and language."""
    rows = _read(spark, data_dir, "documents").select(
        "doc_id", source_mix.text_layout(F.col("text")).alias("domain"), "lang", "source",
        source_mix.count_words(F.col("text")).alias("tokens"))
    return source_mix.mix_sources(stored(rows), weights=MIX_WEIGHTS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, learned from three quarters of them."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    models = language_id.learn_languages(docs.where(~held_out))
    found = language_id.identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), models)
    return found.select("doc_id", "held_out", "lang_pred", "score", "languages")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of each embedding at a cosine of 0.95 or more, and the one kept of each linked group."""
    found = embedding_dedup.embedding_components(_read(spark, data_dir, "embeddings"), least_cosine=0.95)
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id",
                        (F.col("id") == F.col("component_id")).alias("kept"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other embeddings by inner product, for every twentieth embedding."""
    found = neighbours.nearest_neighbours(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in the documents, with their place and the words that differ from the licence's own."""
    return license_scan.find_licenses(_read(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of low quality and, given that, toxic; learned from the labelled ones."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    labels = _read(spark, data_dir, "labels").select(
        "doc_id", (1 - F.col("quality")).alias("low_quality"), F.col("toxic"))
    chain = toxicity.fit_chain(docs, labels, ["low_quality", "toxic"])
    return toxicity.score_chain(docs, chain).select("doc_id", "p_low_quality", "p_toxic", "toxic")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's words left after removing passages of 20 words that occur earlier, as counts and a checksum."""
    left = repeated_passages.drop_repeated_passages(_read(spark, data_dir, "documents").select("doc_id", "text"), least_words=20)
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of words in each document: how many, the one with most repeats, and checksums of all and of the rest."""
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"), least_words=6, least_repeats=4)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    # Exponents are compared as fractions; of equal ones the first run, with the smallest period, counts.
    most = F.aggregate("runs", F.element_at("runs", 1), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    return found.withColumn("most", F.when(F.size("runs") > 0, most)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length DIV most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    found = collocations.best_collocations(_read(spark, data_dir, "documents").select("lang", "text"), most=2_000)
    return found.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
