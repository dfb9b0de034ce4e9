"""Predict which current rows will change soon, so that stable rows can be stored separately."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    col,
    concat_ws,
    date_diff,
    lit,
    log1p,
    when,
    zeroifnull,
)

from varve.functions.events import OP, event_date, is_live, has_sequence
from varve.operators.newest import latest_event_where
from varve.sources.scratch import materialize, workspace

_NUMERIC_FEATURES = ("idle_days", "age_days", "active_days")
_RECENT_DAYS = 7
_CATEGORY_HASH_BUCKETS = 64


def predict_change_probabilities(
    log: DataFrame,
    keys: Sequence[str],
    as_of: date,
    horizon_days: int = 3,
    categories: Sequence[str] = (),
) -> DataFrame:
    """Predict the probability that each row live on ``as_of`` changes within ``horizon_days``.

    A logistic regression is trained on the rows that were live ``horizon_days`` earlier, so no
    event after ``as_of`` leaks into training. The features are days since the key's last change,
    its age, its number of recently active days, and the current values of the ``categories``
    columns. ``did_change`` is the actual outcome recorded in the log, for backtesting.
    """
    training_examples = _build_examples(
        log, keys, as_of - timedelta(days=horizon_days), horizon_days, categories
    )
    scoring_examples = _build_examples(log, keys, as_of, horizon_days, categories)
    scored = _fit_model(training_examples).transform(_with_features(scoring_examples))
    probability = vector_to_array(col("probability"))[1]
    return scored.select(
        *keys, "idle_days", "did_change", probability.alias("change_chance")
    )


def _build_examples(
    log: DataFrame,
    keys: Sequence[str],
    as_of: date,
    horizon_days: int,
    categories: Sequence[str],
) -> DataFrame:
    """Build point-in-time features and the ``did_change`` label for each key live on ``as_of``."""
    days_ago = date_diff(lit(as_of), event_date())
    is_past = days_ago >= 0
    day_bit = when(is_past & (days_ago < _RECENT_DAYS), F.pow(2, days_ago).cast("int"))
    per_key = (
        log.filter(has_sequence() & (days_ago >= -horizon_days))
        .groupBy(*keys)
        .agg(
            latest_event_where(is_past, [OP, *categories]).alias("_cdc_last"),
            F.min(when(is_past, days_ago)).alias("idle_days"),
            F.max(days_ago).alias("age_days"),
            bit_count(zeroifnull(bit_or(day_bit))).alias("active_days"),
            bool_or(~is_past).alias("did_change"),
        )
    )
    category = concat_ws("\t", *(f"_cdc_last.{name}" for name in categories))
    return per_key.filter(is_live(f"_cdc_last.{OP}")).withColumn(
        "_cdc_category", category
    )


def _fit_model(examples: DataFrame) -> PipelineModel:
    """Fit on distinct examples weighted by count, which stay few for any number of keys."""
    weighted_examples = examples.groupBy(
        *_NUMERIC_FEATURES, "_cdc_category", "did_change"
    ).count()
    # Add a weak prior: a key that just changed changes again, and one idle for a month does not.
    # This keeps the fit well-defined when the log has too little history to contain both classes.
    is_active = col("id") == 0
    prior = examples.sparkSession.range(0, 2, numPartitions=1).select(
        when(is_active, 0).otherwise(30).alias("idle_days"),
        lit(30).alias("age_days"),
        is_active.cast("int").alias("active_days"),
        lit("").alias("_cdc_category"),
        is_active.alias("did_change"),
        lit(1).alias("count"),
    )
    stages = [
        FeatureHasher(
            inputCols=["_cdc_category"],
            outputCol="slot",
            numFeatures=_CATEGORY_HASH_BUCKETS,
        ),
        VectorAssembler(
            inputCols=[*(f"log_{name}" for name in _NUMERIC_FEATURES), "slot"],
            outputCol="features",
        ),
        LogisticRegression(
            weightCol="count", regParam=1e-3, standardization=False, maxIter=30
        ),
    ]
    with workspace(examples.sparkSession, "training") as scratch:
        training = materialize(weighted_examples.unionByName(prior), scratch)
        labelled = training.withColumn("label", col("did_change").cast("double"))
        return Pipeline(stages=stages).fit(_with_features(labelled))


def _with_features(examples: DataFrame) -> DataFrame:
    return examples.withColumns(
        {f"log_{name}": log1p(name) for name in _NUMERIC_FEATURES}
    )
