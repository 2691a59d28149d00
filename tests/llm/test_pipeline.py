import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_works_on_odd_documents(spark, data_dir):
    # Made-up odd rows beside real ones: nulls, an empty text, a repeated row.
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    odd = spark.createDataFrame([(90_001, None, None, None, None), (90_002, "", "en", "s", 0), (None, "the of", None, "s", 6)],
                                docs.schema)
    rows = docs.union(odd).union(docs.limit(1))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, data_dir).checkpoint()
        assert rows.columns == docs.columns, name
    assert rows.select("doc_id").distinct().count() > 0.8 * docs.select("text").distinct().count()
    assert corpus_pipeline.STAGES[-1][1](spark, rows, data_dir).count() >= rows.count()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), data_dir).count() == 0


def test_texts_in_several_languages_stay(spark, data_dir):
    # A made-up notice: the same length of text in each of four languages.
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    parts = {r.lang: r.text[:600] for r in docs.where("n_chars > 1500").collect()}
    assert len(parts) == 4
    notice = spark.createDataFrame([(90_001, " ".join(parts.values()), None, "s", 2400)], docs.schema)
    kept = corpus_pipeline.identify_language(spark, docs.union(notice), data_dir)
    assert kept.where("doc_id = 90001").count() == 1


def test_long_texts_reach_workers_in_small_batches(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    corpus_pipeline.pack_sequences(spark, docs.limit(0), data_dir)
    texts = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("word "), 100_000).alias("text"))
    sizes = texts.mapInArrow(
        lambda batches: (pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["n"]) for batch in batches), "n long")
    assert max(row.n for row in sizes.collect()) < 6 << 20
