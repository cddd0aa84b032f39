"""Predict from a transaction's first observation whether it will linger in a node's pool.

The model is a logistic regression on bucketed features. Bucketing reduces the training data to exact
counts per feature combination, at most about 100,000 rows. Fitting therefore needs no further scan
of the transactions and does not depend on how they were partitioned.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    floor,
    greatest,
    least,
    lit,
    log2,
    struct,
    when,
)

from nodelens.functions.times import parse_instant, seconds_between
from nodelens.operators.sightings import fee_cap, get_valid_observations
from nodelens.schemas import SET_CODE_TYPE
from nodelens.storage import checkpoint_df, persisted

# Min and max log2 bucket per feature: about 0.02 to 1,100 gwei, and 16,000 to 17 million gas.
_LOG2_BUCKET_RANGES = {"tip": (24, 40), "fee_cap": (24, 40), "gas": (14, 24)}

_FEATURE_COLUMNS = ("queued", "type", *_LOG2_BUCKET_RANGES)
_MISSING_BUCKET = -1


def predict_lingering(
    transactions: DataFrame, train_before: str, linger_seconds: int = 60
) -> DataFrame:
    """Train on transactions first seen before the ISO-8601 timestamp ``train_before`` and score the rest.

    Returns ``node_id, tx_hash``, the true label ``lingered`` and the predicted ``probability``.
    """
    examples = checkpoint_df(_build_labeled_examples(transactions, linger_seconds))
    is_training = col("first_seen") < parse_instant(lit(train_before))
    probability = _fit(examples.filter(is_training))
    return examples.filter(~is_training).select(
        "node_id", "tx_hash", "lingered", probability.alias("probability")
    )


def _fit(examples: DataFrame) -> Column:
    """Fit the model and return the predicted probability as an expression over the bucketed features."""
    counts = examples.groupBy(
        *_FEATURE_COLUMNS, col("lingered").cast("int").alias("label")
    ).count()
    # A single sorted partition fixes the floating-point summation order, making the fit deterministic.
    with persisted(
        counts.repartition(1).sortWithinPartitions(*counts.columns)
    ) as training:
        base_rate = training.agg(
            F.sum(col("label") * col("count")) / F.sum("count")
        ).first()[0]
        if base_rate in (None, 0, 1):
            return lit(0.5 if base_rate is None else base_rate)
        indicators = _build_indicator_features()
        features = array_to_vector(array(*indicators).cast("array<double>"))
        estimator = LogisticRegression(
            weightCol="count", regParam=0.01, maxIter=30, tol=1e-5
        )
        model = estimator.fit(training.withColumn("features", features))
    coefficients = model.coefficients.toArray().tolist()
    logit_terms = (
        when(indicator, weight).otherwise(0.0)
        for indicator, weight in zip(indicators, coefficients)
    )
    return 1 / (1 + exp(-sum(logit_terms, lit(model.intercept))))


def _build_labeled_examples(transactions: DataFrame, linger_seconds: int) -> DataFrame:
    """Return one labeled row per node and transaction hash, with features from the first observation only."""
    amounts = {
        "tip": coalesce("max_priority_fee_per_gas", "gas_price"),
        "fee_cap": fee_cap(),
        "gas": col("gas_limit"),
    }
    observation = struct(
        col("snapshot_timestamp").alias("first_seen"),
        col("pool_status").eqNullSafe("queued").alias("queued"),
        when(col("tx_type") <= SET_CODE_TYPE, col("tx_type"))
        .otherwise(_MISSING_BUCKET)
        .alias("type"),
        *(
            _log2_bucket(amount, *_LOG2_BUCKET_RANGES[name]).alias(name)
            for name, amount in amounts.items()
        ),
    )
    lingered = (
        seconds_between(F.min("snapshot_timestamp"), F.max("snapshot_timestamp"))
        > linger_seconds
    )
    grouped = get_valid_observations(transactions).groupBy("tx_hash", "node_id")
    return grouped.agg(
        F.min(observation).alias("first"), lingered.alias("lingered")
    ).select("node_id", "tx_hash", "lingered", "first.*")


def _log2_bucket(amount: Column, min_bucket: int, max_bucket: int) -> Column:
    clipped = least(greatest(floor(log2(amount)), lit(min_bucket)), lit(max_bucket))
    return when(amount.isNull(), _MISSING_BUCKET).otherwise(clipped)


def _build_indicator_features() -> list[Column]:
    """One-hot encode the categories and thermometer-encode the amounts, so adjacent buckets share weights."""
    indicators = [
        col("queued"),
        *(col("type") == tx_type for tx_type in range(SET_CODE_TYPE + 1)),
    ]
    for name, (min_bucket, max_bucket) in _LOG2_BUCKET_RANGES.items():
        indicators += [
            col(name) >= bucket for bucket in range(min_bucket, max_bucket + 1)
        ]
    return indicators
