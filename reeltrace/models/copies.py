"""Predict a copy's size from its class, and its class from its size. Both models assume a stable encoder byte rate."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltrace.functions.paths import HIGH, LOW, OTHER
from reeltrace.models.classifier import TRAIN_BEFORE, score, train_classifier
from reeltrace.operators.joins import null_safe_lookup
from reeltrace.plans.copies import COPY_KEY
from reeltrace.plans.copy_health import completed_copies, measured_copies
from reeltrace.plans.matching import guid_matches
from reeltrace.sources.tables import FleetTables, Records
from reeltrace.storage.scratch import materialize, scratch_folder
from reeltrace.storage.versions import publish

# Fallback when there is no training data: about 8 Mbit/s, between proxy and master bitrates.
NEUTRAL_BYTE_RATE = 1e6

# Rates are binned in 0.5% steps and clamped so that every prediction is finite and positive.
_BINS_PER_LOG_UNIT = 200
_LOG_RATE = "greatest(least(ln(size_bytes) - ln(duration_seconds), 100), -100)"

_CLASS_FEATURES = ["log_rate", "profile_name"]


def _split_train_test(copies: DataFrame, train_before: date) -> DataFrame:
    dated_copies = copies.where("registered_at IS NOT NULL")
    return materialize(
        dated_copies.selectExpr(
            *COPY_KEY,
            "location_class",
            "profile_name",
            "size_bytes",
            "duration_seconds",
            f"date(registered_at) < DATE '{train_before}' AS earlier",
        )
    )


def fit_byte_rates(train_df: DataFrame) -> DataFrame:
    """Fit the size model: the median ``byte_rate`` per class and preset (``level`` 0), per class (1) and overall (3).

    The median is robust to truncated copies. It is computed from a histogram of integer bins, which is bounded in size
    and gives the same result regardless of partitioning.
    """
    group_cols = ["level", "location_class", "profile_name"]
    histogram = (
        train_df.selectExpr(
            "*", f"int(rint({_LOG_RATE} * {_BINS_PER_LOG_UNIT})) AS step"
        )
        .groupingSets(
            [["step", *group_cols[1:]], ["step", "location_class"], ["step"]],
            "step",
            *group_cols[1:],
        )
        .agg(F.expr("int(grouping_id()) AS level"), F.count("*").alias("copies"))
    )
    window = Window.partitionBy(*group_cols)
    at_or_above_median = 2 * F.sum("copies").over(window.orderBy("step")) >= F.sum(
        "copies"
    ).over(window)
    upper_half = histogram.withColumn("past_half", at_or_above_median).where(
        "past_half"
    )
    return upper_half.groupBy(*group_cols).agg(
        F.expr(f"exp(min(step) / {_BINS_PER_LOG_UNIT}) AS byte_rate")
    )


def predict_bytes(copies: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``predicted_bytes``: the duration times the most specific rate available for the row's class and preset."""
    preset_rates = rates.where("level = 0").selectExpr(
        "location_class", "profile_name", "byte_rate AS preset_rate"
    )
    class_rates = rates.where("level = 1").selectExpr(
        "location_class", "byte_rate AS class_rate"
    )
    overall_rate = rates.where("level = 3").selectExpr("max(byte_rate)").scalar()
    with_rates = null_safe_lookup(
        copies, preset_rates, ["location_class", "profile_name"]
    )
    with_rates = null_safe_lookup(with_rates, class_rates, "location_class")
    rate = F.coalesce(
        "preset_rate", "class_rate", overall_rate, F.lit(NEUTRAL_BYTE_RATE)
    )
    return with_rates.select(
        *copies.columns, (rate * F.col("duration_seconds")).alias("predicted_bytes")
    )


def backtest_sizes(records: Records, train_before: date, output: str) -> DataFrame:
    """Train on completed copies registered before ``train_before`` and predict the sizes of later copies."""
    examples = _split_train_test(
        completed_copies(records, "profile_name"), train_before
    )
    rates = publish(fit_byte_rates(examples.where("earlier")), output)
    return predict_bytes(examples.where("NOT earlier"), rates).select(
        *COPY_KEY, "size_bytes", "predicted_bytes"
    )


def classify_by_size(
    files: DataFrame,
    locations: DataFrame,
    tasks: DataFrame,
    train_before: date,
    output: str,
) -> DataFrame:
    """Train a high/low quality classifier on keyword-labelled copies before ``train_before`` and classify the rest."""
    copies = measured_copies(
        locations, guid_matches(files, tasks, "profile_name"), "profile_name"
    )
    copies = _split_train_test(copies, train_before).selectExpr(
        "*",
        f"round({_LOG_RATE} - {math.log(NEUTRAL_BYTE_RATE)}D, 1) AS log_rate",
        f"location_class = '{HIGH}' AS is_high",
        f"earlier AND location_class != '{OTHER}' AS is_example",
    )
    train_classifier(copies.where("is_example"), _CLASS_FEATURES, "is_high", output)
    return score(
        copies.where("NOT is_example"), _CLASS_FEATURES, output, "chance"
    ).selectExpr(
        *COPY_KEY,
        "location_class",
        f"if(chance >= 0.5, '{HIGH}', '{LOW}') AS predicted_class",
    )


def copy_size_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_before: date = TRAIN_BEFORE,
) -> DataFrame:
    """Return the predicted and actual sizes of recent copies, for storage capacity planning."""
    return backtest_sizes(
        FleetTables(spark, data_dir).records,
        train_before,
        output or scratch_folder(spark, "size-model"),
    )


def copy_class_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_before: date = TRAIN_BEFORE,
) -> DataFrame:
    """Predict high or low quality from byte rate and preset, for recent copies and those with no path keyword match."""
    fleet = FleetTables(spark, data_dir)
    output = output or scratch_folder(spark, "class-model")
    return classify_by_size(
        fleet.files, fleet.locations, fleet.tasks, train_before, output
    )
