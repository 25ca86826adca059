"""Session purchase propensity model, using only features available at session start."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.measures import is_purchase
from footfall.reports.sessions import first_event
from footfall.scratch import materialize

HISTORY_DAYS = 28

_HISTORY_COLUMNS = ("recent_days", "recent_purchases")
_FEATURE_COLUMNS = ("device", "referrer", *_HISTORY_COLUMNS)
_NUM_HASHED_FEATURES = 4096
_RIDGE_PENALTY = 0.01


def build_session_examples(events: DataFrame) -> DataFrame:
    """Return one row per session with `started_at`, the label `purchased` and the model features.

    The features are the first event's device and referrer, and the user's active days and purchases in the four
    weeks before that day. Counts are log-scaled and rounded, which keeps the number of distinct examples small.
    """
    sessions = (
        events.groupBy("session_id")
        .agg(
            first_event(through="device").alias("first"),
            F.bool_or(is_purchase()).alias("purchased"),
        )
        .select(
            "session_id",
            "purchased",
            F.col("first.event_time").alias("started_at"),
            "first.*",
        )
        .withColumn("day", F.unix_date(F.to_date("started_at")))
    )
    lookback_window = (
        Window.partitionBy("user_id").orderBy("day").rangeBetween(-HISTORY_DAYS, -1)
    )
    counts = (
        F.count("*").over(lookback_window),
        F.coalesce(F.sum("purchases").over(lookback_window), F.lit(0)),
    )
    history = (
        events.groupBy("user_id", F.unix_date(F.to_date("event_time")).alias("day"))
        .agg(F.count_if(is_purchase()).alias("purchases"))
        .withColumns(
            {
                name: F.round(F.log1p(count), 1)
                for name, count in zip(_HISTORY_COLUMNS, counts)
            }
        )
    )
    return sessions.join(history, ["user_id", "day"]).select(
        "session_id", "started_at", "purchased", *_FEATURE_COLUMNS
    )


def train(examples: DataFrame, model_path: str) -> None:
    """Fit a logistic regression and save it to `model_path`, which must not exist yet.

    Features are hashed, so an unseen device or referrer needs no special handling.
    """
    label = F.col("purchased").cast("long").alias("label")
    observed_df = examples.groupBy(*_FEATURE_COLUMNS, label).agg(
        F.count("*").alias("weight")
    )
    # Add one synthetic example per class so the fit stays finite when all real examples have the same label.
    synthetic_df = (
        examples.sparkSession.range(0, 2, numPartitions=1)
        .toDF("label")
        .withColumn("weight", F.lit(1))
    )
    training_df = materialize(
        observed_df.unionByName(synthetic_df, allowMissingColumns=True)
    )
    stages = [
        FeatureHasher(
            inputCols=_FEATURE_COLUMNS,
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        ),
        LogisticRegression(weightCol="weight", regParam=_RIDGE_PENALTY),
    ]
    Pipeline(stages=stages).fit(training_df).save(model_path)


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Return `session_id`, `purchased` and `score`, the purchase probability predicted by the saved model."""
    predictions = PipelineModel.load(model_path).transform(examples)
    return predictions.select(
        "session_id",
        "purchased",
        vector_to_array(F.col("probability"))[1].alias("score"),
    )
