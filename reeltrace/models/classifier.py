"""Shared binary classifier: logistic regression on hashed, binned features."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrace.operators.rows import union_by_name
from reeltrace.storage.scratch import materialize
from reeltrace.storage.versions import Versions

# Models train on data before this cutoff and score data on or after it.
TRAIN_BEFORE = date(2025, 3, 31)

_NUM_HASH_FEATURES = 2**14
_CELLS_PER_TASK = 250_000

# Partial gradients are summed in task completion order. Rounding removes that floating-point noise from the scores.
_SCORE_DIGITS = 6


def log_bin(value_sql: str, bins_per_doubling: int = 1) -> str:
    """Build SQL for a value's signed logarithmic bin, cast to string so the classifier treats it as categorical."""
    return f"string(sign({value_sql}) * rint(log2(1 + abs({value_sql})) * {bins_per_doubling}))"


def _hash_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Hash string features as categorical and numeric ones as continuous. Null and unseen values don't affect scores."""
    return FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="_features",
        numFeatures=_NUM_HASH_FEATURES,
    ).transform(df)


def train_classifier(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str, output: str
) -> None:
    """Train a classifier for the boolean ``label_col`` on ``feature_cols`` and publish it to ``output``.

    Examples with identical bins are first aggregated into weighted rows in a single pass over the data. The optimiser
    then iterates over a table whose size is bounded by the number of bin combinations.
    """
    spark = train_df.sparkSession
    counts = train_df.groupBy(
        *feature_cols, F.expr(f"double({label_col}) AS _label")
    ).agg(F.count("*").alias("_weight"))
    # Add one featureless example per class so the fit is defined for single-class or empty training data.
    prior = spark.range(2, numPartitions=1).selectExpr(
        "double(id) AS _label", "1L AS _weight"
    )
    weighted_df = materialize(union_by_name([counts, prior]))
    num_partitions = math.ceil(weighted_df.count() / _CELLS_PER_TASK)
    weighted_df = weighted_df.repartition(
        num_partitions, *feature_cols
    ).sortWithinPartitions(*weighted_df.columns)
    estimator = LogisticRegression(
        featuresCol="_features",
        labelCol="_label",
        weightCol="_weight",
        probabilityCol="_probability",
        regParam=1e-4,
        standardization=False,
        maxIter=60,
        tol=1e-3,
    )
    model = estimator.fit(_hash_features(weighted_df, feature_cols))
    with Versions(spark, output).replacement() as folder:
        model.save(f"{folder}/model")


def score(
    df: DataFrame, feature_cols: Sequence[str], model_path: str, score_col: str
) -> DataFrame:
    """Add ``score_col``, the positive-class probability from the model published at ``model_path``."""
    model = LogisticRegressionModel.load(
        f"{Versions(df.sparkSession, model_path).latest().uri}/model"
    )
    probability = F.round(vector_to_array("_probability")[1], _SCORE_DIGITS)
    return model.transform(_hash_features(df, feature_cols)).select(
        *df.columns, probability.alias(score_col)
    )
