"""Toxicity of texts by a chain of linear classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.groups import stored

# The models are fitted on about this many labelled rows, taken by a hash of their id.
TRAINING_ROWS = 30_000
# Words that enter the models: the strongest signs of each label, beyond this many standard errors.
WORDS_PER_LABEL = 2_000
LEAST_EVIDENCE = 5.0
# Letters in the beginning of a word.
BEGINNING = 4
FOLDS = 3
THRESHOLD = 0.5


@dataclass
class Chain:
    """A vocabulary, and for each label in order the model that also reads the labels before it."""

    labels: list[str]
    words: CountVectorizerModel | None
    models: list[LogisticRegressionModel | float] = field(default_factory=list)


def words_in(text: Column) -> Column:
    """The distinct words of a text in lower case, and their beginnings, such as ``hate-`` for ``hateful``.

    Beginnings stand for all forms of a word, most of which are too rare to be learned one by one.
    """
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+"))
    longer = F.filter(words, lambda w: F.length(w) > BEGINNING)
    return F.concat(words, F.array_distinct(F.transform(longer, lambda w: F.concat(F.left(w, F.lit(BEGINNING)), F.lit("-")))))


def telling_words(rows: DataFrame, labels: Sequence[str]) -> list[str]:
    """Words whose share of documents differs most between a label's positive and other rows.

    The difference is measured in standard errors, over all words of all rows;
    at most ``WORDS_PER_LABEL`` words a label reach the driver.
    """
    totals = rows.agg(F.count("*"), *[F.sum(label) for label in labels]).first()
    words = rows.select(F.explode("_words").alias("word"), *labels).where("word <> ''")
    counts = stored(words.groupBy("word").agg(F.count("*").alias("n"), *[F.sum(x).alias(x) for x in labels]).where("n >= 5"))
    chosen: set[str] = set()
    for label, positive in zip(labels, totals[1:]):
        if not positive or positive == totals[0]:
            continue
        share = positive / totals[0]
        expected = F.col("n") * share
        evidence = F.abs(F.col(label) - expected) / F.sqrt(expected * (1 - share) + 1)
        best = counts.select("word", evidence.alias("evidence")).where(F.col("evidence") >= LEAST_EVIDENCE)
        chosen |= {r[0] for r in best.orderBy(F.desc("evidence"), "word").limit(WORDS_PER_LABEL).collect()}
    return sorted(chosen)


def _assemble(rows: DataFrame, earlier: Sequence[str]) -> DataFrame:
    columns = ["_found", *[f"p_{label}" for label in earlier]]
    return VectorAssembler(inputCols=columns, outputCol="_features").transform(rows.drop("_features"))


def _probability(rows: DataFrame, model: LogisticRegressionModel | float, label: str) -> DataFrame:
    """Add ``p_<label>``; a label that never varied has its constant."""
    if isinstance(model, float):
        return rows.withColumn(f"p_{label}", F.lit(model))
    scored = model.transform(rows).withColumn(f"p_{label}", vector_to_array("_probability")[1])
    return scored.drop("_raw", "_probability", "_prediction")


def _fit(rows: DataFrame, label: str) -> LogisticRegressionModel | float:
    values = [r[0] for r in rows.select(label).distinct().collect()]
    if len(values) < 2:
        return float(values[0]) if values else 0.0
    return LogisticRegression(labelCol=label, featuresCol="_features", rawPredictionCol="_raw", probabilityCol="_probability",
                              predictionCol="_prediction", regParam=0.001, maxIter=30).fit(rows)


def training_sample(labelled: DataFrame, labels: Sequence[str], id_col: str, size: int) -> DataFrame:
    """About ``size`` rows, all if there are fewer, one per id, chosen by a hash of the id.

    Rows with a null id or label are left out; of rows that repeat an id, the largest value of each label counts.
    """
    rows = labelled.select(id_col, *[F.col(x).cast("double").alias(x) for x in labels]).dropna()
    rows = rows.groupBy(id_col).agg(*[F.max(x).alias(x) for x in labels])
    share = size / max(size, rows.count())
    return rows.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 40)) < int(share * (1 << 40)))


def fit_chain(docs: DataFrame, labelled: DataFrame, labels: Sequence[str], id_col: str = "doc_id", text_col: str = "text") -> Chain:
    """Fit one logistic model per label, in order, each reading the probabilities of those before it.

    ``labelled`` gives labels of 0 or 1 by ``id_col``. The sample is drawn from
    it first, so only the ids of about ``TRAINING_ROWS`` documents meet the
    texts. What a later model reads while it is fitted comes from models that did not
    see the row: the rows are cut into ``FOLDS`` parts by a hash of the text, so
    copies stay together, and each part is scored by a model of the others.
    Without any labelled row, all probabilities are 0.
    """
    sample = F.broadcast(training_sample(labelled, labels, id_col, TRAINING_ROWS))
    text = F.col(text_col)
    rows = stored(docs.select(id_col, text.alias("text")).join(sample, id_col).select(
        words_in(F.col("text")).alias("_words"), F.pmod(F.xxhash64("text"), F.lit(FOLDS)).alias("fold"), *labels))
    vocabulary = telling_words(rows, labels)
    if not vocabulary:
        return Chain(list(labels), None, [r or 0.0 for r in rows.agg(*[F.avg(x) for x in labels]).first()])
    counter = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="_words", outputCol="_found").setBinary(True)
    chain = Chain(list(labels), counter)
    rows = stored(counter.transform(rows).drop("_words"))
    for n, label in enumerate(labels):
        rows = _assemble(rows, labels[:n])
        chain.models.append(_fit(rows, label))
        if n + 1 < len(labels):
            parts = [_probability(rows.where(F.col("fold") == k), _fit(rows.where(F.col("fold") != k), label), label)
                     for k in range(FOLDS)]
            rows = parts[0]
            for part in parts[1:]:
                rows = rows.unionByName(part)
            rows = stored(rows)
    return chain


def score_chain(docs: DataFrame, chain: Chain, text_col: str = "text") -> DataFrame:
    """Add ``p_<label>`` for each label of the chain and a boolean column named like the last label.

    Null and empty texts are scored like a text without telling words. Other
    columns stay, except those that the new ones replace.
    """
    names = [f"p_{label}" for label in chain.labels]
    kept = [c for c in docs.columns if c not in {*names, chain.labels[-1]}]
    rows = docs.select(*kept, words_in(F.col(text_col)).alias("_words"))
    if chain.words is not None:
        rows = chain.words.transform(rows)
    for n, (label, model) in enumerate(zip(chain.labels, chain.models)):
        rows = _probability(rows if chain.words is None else _assemble(rows, chain.labels[:n]), model, label)
    return rows.withColumn(chain.labels[-1], F.col(names[-1]) >= THRESHOLD).select(*kept, *names, chain.labels[-1])
