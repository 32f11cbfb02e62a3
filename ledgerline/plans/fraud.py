"""Fraud screening: learn from past card transactions, and score later ones."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import cards
from ledgerline.session import fresh_path, use_utc
from ledgerline.sources.lines import read_fact_lines

CUTOFF = "2024-06-03 00:00:00"
# Sums differ in their last digits from run to run; rounded probabilities do not.  No transaction is certain to be a fraud, or not to be one.
PLACES, MARGIN = 6, 1e-6


def _features() -> dict[str, Column]:
    """Numbers that the model reads; amounts by their size, and trust and age within their usual bounds."""
    hour = F.col("transaction_hour") * 3.141592653589793 / 12
    return {
        "f_amount": F.signum("amount") * F.log1p(F.abs("amount")),
        "f_foreign": (F.col("foreign_transaction") == 1).cast("double"),
        "f_mismatch": (F.col("location_mismatch") == 1).cast("double"),
        "f_both": ((F.col("foreign_transaction") == 1) & (F.col("location_mismatch") == 1)).cast("double"),
        "f_trust": F.least(F.greatest("device_trust_score", F.lit(0.0)), F.lit(100.0)),
        "f_age": F.least(F.greatest(F.col("cardholder_age").cast("double"), F.lit(0.0)), F.lit(120.0)),
        "f_hour_sin": F.sin(hour), "f_hour_cos": F.cos(hour),
    }


def _inputs() -> list[Column]:
    """All that the model reads of a transaction."""
    category = F.concat(F.lit("category "), F.coalesce("merchant_category", F.lit("")))
    return [category.alias("f_category"), *(c.alias(name) for name, c in _features().items())]


def fit_fraud_model(transactions: DataFrame, penalty: float = 0.002) -> PipelineModel:
    """Logistic regression of ``is_fraud`` on the other fields of :func:`cards.parse_card_feed_lines`.

    The ``penalty`` leaves out fields that say little, so that few frauds are enough
    to learn from.  One made-up fraud and one other transaction are added, so that a model can be
    learnt from few rows, or from rows without any fraud.
    """
    prior = transactions.sparkSession.range(2, numPartitions=1).select(
        F.lit("category ").alias("f_category"), F.col("id").cast("double").alias("label"), *(F.lit(0.0).alias(name) for name in _features())
    )
    labelled = transactions.select((F.col("is_fraud") == 1).cast("double").alias("label"), *_inputs())
    stages = [
        StringIndexer(inputCol="f_category", outputCol="category_index", handleInvalid="keep"),
        OneHotEncoder(inputCol="category_index", outputCol="category"),
        VectorAssembler(inputCols=["category", *_features()], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=50),
    ]
    return Pipeline(stages=stages).fit(labelled.unionByName(prior))


def with_fraud_probability(transactions: DataFrame, model: PipelineModel) -> DataFrame:
    """Transactions with ``fraud_probability``, strictly between 0 and 1."""
    columns = [F.col(c) for c in transactions.columns]
    scored = model.transform(transactions.select("*", *_inputs()))
    chance = F.round(vector_to_array("probability")[1], PLACES)
    return scored.select(*columns, F.least(F.greatest(chance, F.lit(MARGIN)), F.lit(1 - MARGIN)).alias("fraud_probability"))


def card_fraud_probability(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF, model_path: str | None = None) -> DataFrame:
    """Chance of fraud of every card transaction from ``cutoff`` (UTC) on, learnt from all earlier ones.

    The model is stored in ``model_path``, a new folder unless it is named, and
    scores come from the stored model, as they would for later files.
    """
    use_utc(spark)
    rows = cards.parse_card_feed_lines(read_fact_lines(spark, tables_dir, "card_feed_lines"))
    past = F.col("event_ts") < F.lit(cutoff).cast("timestamp")
    path = model_path or fresh_path(spark, "fraud-model")
    fit_fraud_model(rows.where(past)).save(path)
    later = with_fraud_probability(rows.where(~past), PipelineModel.load(path))
    return later.select("file", "line_no", "transaction_id", "cardholder_id", "event_ts", "amount", "is_fraud", "fraud_probability")
