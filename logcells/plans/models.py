"""Train invalid-traffic and click-through-rate models on older ad records and score newer ones.

Both models are logistic regressions over hashed categorical features, so unseen and null values
need no vocabulary, and model size doesn't grow with the data.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logcells import storage
from logcells.functions.text import not_empty
from logcells.functions.times import epoch_seconds, time_literal
from logcells.operators import ad_records
from logcells.operators.ad_records import CLICK_KEYS, CLICK_SECONDS, INVALID, VALID
from logcells.operators.as_of import nearest_match

logger = logging.getLogger(__name__)

# Invalid traffic depends on where and when an ad is shown; clicks also depend on the ad itself.
TRAFFIC_FEATURES = ("ak", "flow_owner", "ccode", "ad_location", "event_type", "hour")
CLICK_FEATURES = (
    "ad_location",
    "ak",
    "advertiser",
    "production",
    "ad_plan",
    "creative",
)

_NUM_HASHED_FEATURES = 1 << 16
_SCORE_BINS = 10_000


@dataclass(frozen=True)
class ScoringResult:
    """Scored events and their ``quality`` metrics: class counts and ROC AUC.

    If there are no labelled events before the cutoff, every score is 0.5 and ``is_constant_prior``
    is true in ``quality``.
    """

    scores: DataFrame
    quality: dict[str, float | None]


def score_invalid_traffic(
    records: DataFrame, cutoff: datetime, output_folder: str
) -> ScoringResult:
    """Train on labelled events before ``cutoff`` and predict ``p_invalid`` for later events.

    The model, scores and metrics are written under ``output_folder``, which must be new.
    """
    valid_flag = F.col("valid_flag")
    events = ad_records.with_event_time(records).withColumn(
        "hour", F.hour("event_time")
    )
    examples = events.select(
        "ad_event_id",
        *TRAFFIC_FEATURES,
        (F.col("event_time") < time_literal(cutoff)).alias("is_training"),
        F.when(valid_flag.isin(VALID, INVALID), valid_flag == INVALID).alias(
            "is_invalid"
        ),
    ).distinct()
    return _train_and_score(
        examples, TRAFFIC_FEATURES, "is_invalid", "p_invalid", output_folder
    )


def score_click_rate(
    records: DataFrame, cutoff: datetime, output_folder: str
) -> ScoringResult:
    """Train on impressions before ``cutoff`` and predict ``p_click`` for later impressions.

    An impression is positive if the same user clicks the same creative within 30 minutes. Training
    ignores clicks at or after the cutoff. Outputs are written as in :func:`score_invalid_traffic`.
    """
    event_type = F.col("event_type")
    is_impression = (
        (event_type == "show") & not_empty(F.col("uid")) & not_empty(F.col("creative"))
    )
    columns = list(dict.fromkeys([*CLICK_KEYS, *CLICK_FEATURES]))
    timeline = ad_records.build_timeline(
        records, is_impression, event_type == "click", columns
    )
    impressions = nearest_match(timeline, CLICK_KEYS, CLICK_SECONDS, forward=True)

    cutoff_second = epoch_seconds(time_literal(cutoff))
    is_training = F.col("second") < cutoff_second
    is_click_observable = ~is_training | (F.col("match.second") < cutoff_second)
    examples = impressions.select(
        F.col("event_id").alias("ad_event_id"),
        *CLICK_FEATURES,
        is_training.alias("is_training"),
        (F.isnotnull("match") & is_click_observable).alias("clicked"),
    )
    return _train_and_score(
        examples, CLICK_FEATURES, "clicked", "p_click", output_folder
    )


def evaluate_ranking(
    scores: DataFrame, score_column: str, label_column: str
) -> dict[str, float | None]:
    """Return class counts and ROC AUC for labelled events. AUC is None if either class is absent.

    AUC is computed from a histogram of the scores to avoid sorting the events.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    negatives_below = F.sum(negatives).over(Window.orderBy("bin")) - negatives / 2
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return (
        scores.groupBy(F.floor(F.col(score_column) * _SCORE_BINS).alias("bin"))
        .agg(
            F.count_if(label_column).alias("positives"),
            F.count_if(~F.col(label_column)).alias("negatives"),
        )
        .withColumn("pairs_won", positives * negatives_below)
        .agg(
            F.coalesce(F.sum(positives), F.lit(0)).alias("positives"),
            F.coalesce(F.sum(negatives), F.lit(0)).alias("negatives"),
            F.try_divide(F.sum("pairs_won"), total_pairs).alias("area_under_roc"),
        )
        .first()
        .asDict()
    )


def _train_and_score(
    examples: DataFrame,
    feature_columns: Sequence[str],
    label_column: str,
    score_column: str,
    output_folder: str,
) -> ScoringResult:
    spark = examples.sparkSession
    examples = storage.materialize(examples, "examples")
    # Aggregate duplicate examples into weighted rows so iteration cost doesn't grow with traffic.
    training = storage.materialize(
        examples.filter(F.col("is_training") & F.isnotnull(label_column))
        .groupBy(*feature_columns, F.col(label_column).cast("double").alias("label"))
        .count(),
        "training",
    )
    if is_constant_prior := training.isEmpty():
        null_features = (
            F.lit(None).cast(training.schema[name].dataType).alias(name)
            for name in feature_columns
        )
        label_and_weight = F.col("id").cast("double").alias("label"), F.lit(1).alias(
            "count"
        )
        training = spark.range(2, numPartitions=1).select(
            *null_features, *label_and_weight
        )
    hasher = FeatureHasher(
        inputCols=list(feature_columns),
        categoricalCols=list(feature_columns),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        family="binomial", weightCol="count", regParam=0.1, maxIter=20, tol=1e-4
    )
    Pipeline(stages=[hasher, regression]).fit(training).save(f"{output_folder}/model")

    model = PipelineModel.load(f"{output_folder}/model")
    scores = model.transform(examples.filter(~F.col("is_training"))).select(
        "ad_event_id",
        vector_to_array("probability")[1].alias(score_column),
        label_column,
    )
    scores.write.parquet(f"{output_folder}/scores")
    scores = storage.read_parquet(spark, [f"{output_folder}/scores"], scores.schema)

    metrics = {
        **evaluate_ranking(scores, score_column, label_column),
        "is_constant_prior": is_constant_prior,
    }
    storage.create_text_atomically(
        spark, f"{output_folder}/quality.json", json.dumps(metrics)
    )
    logger.info("%s on the scored period: %s", score_column, metrics)
    return ScoringResult(scores, metrics)
