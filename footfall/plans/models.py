"""Plans that train and apply machine learning models on the events."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import timestamp_literal, start_of_day
from footfall.models import forecast, propensity, segments
from footfall.plans.snapshot import SNAPSHOT_TIME
from footfall.scratch import materialize, create_scratch_dir
from footfall.sources.dataset import Dataset

HELD_OUT_SESSION_DAYS = 25


def purchase_propensity(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Train a purchase propensity model on earlier sessions, and score the sessions of the last 25 days."""
    examples_df = materialize(
        propensity.build_session_examples(Dataset(spark, data_dir).events())
    )
    is_training = F.col("started_at") < timestamp_literal(
        start_of_day(as_of) - timedelta(days=HELD_OUT_SESSION_DAYS)
    )
    model_path = f"{create_scratch_dir(spark, 'propensity')}/model"
    propensity.train(examples_df.filter(is_training), model_path)
    return propensity.score(examples_df.filter(~is_training), model_path)


def user_segments(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Cluster users by recency, visit frequency and spend."""
    return segments.user_segments(Dataset(spark, data_dir).events(), as_of)


def hourly_traffic_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Backtest each country's hourly traffic forecast on the last seven complete days, training on earlier days."""
    return forecast.backtest_hourly_traffic(
        Dataset(spark, data_dir).events(), start_of_day(as_of) - timedelta(weeks=1)
    )
