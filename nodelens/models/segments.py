"""Behavioural segmentation of senders into groups such as regular payers, bots and set-code sponsors."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from nodelens.operators.sightings import distinct_transactions
from nodelens.schemas import SET_CODE_TYPE
from nodelens.session import run_concurrently
from nodelens.storage import checkpoint_df, persisted


def build_sender_profiles(transactions: DataFrame) -> DataFrame:
    """Compute each sender's distinct transaction count, set-code share, mean gas limit and mean calldata size."""
    return (
        distinct_transactions(transactions)
        .filter(col("from_address").isNotNull())
        .groupBy("from_address")
        .agg(
            count("*").alias("txs"),
            (count_if(col("tx_type") == SET_CODE_TYPE) / count("*")).alias(
                "set_code_share"
            ),
            avg(coalesce("gas_limit", lit(0))).alias("mean_gas"),
            avg("input_data_size_bytes").alias("mean_calldata_bytes"),
        )
    )


def assign_segments(
    profiles: DataFrame, num_segments: int = 5, restarts: int = 4
) -> DataFrame:
    """Add a zero-based ``segment`` column by running k-means on the standardised sender profiles.

    K-means can converge to a poor local optimum, so it is run with several seeds and the lowest-cost model is used.
    """
    profiles = checkpoint_df(profiles)
    features = _standardise_features(profiles)
    if not features:
        return profiles.withColumn("segment", lit(0))
    with persisted(
        profiles.withColumn("features", array_to_vector(array(*features)))
    ) as dataset:
        estimators = (
            KMeans(
                k=num_segments, seed=seed, maxIter=50, tol=1e-3, predictionCol="segment"
            )
            for seed in range(restarts)
        )
        models = run_concurrently(
            profiles.sparkSession,
            *(partial(estimator.fit, dataset) for estimator in estimators)
        )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(dataset)
        .drop("features")
    )


def _standardise_features(profiles: DataFrame) -> list[Column]:
    """Scale features to zero mean and unit variance, log-transforming the heavy-tailed ones first.

    Constant features are dropped.
    """
    features = [
        col("set_code_share"),
        *(log1p(name) for name in ("txs", "mean_gas", "mean_calldata_bytes")),
    ]
    stats = profiles.agg(
        *(struct(F.min(x) < F.max(x), avg(x), stddev_pop(x)) for x in features)
    ).first()
    return [
        (feature - mean) / stddev
        for feature, (has_variance, mean, stddev) in zip(features, stats)
        if has_variance
    ]
