"""Views of the ``transactions`` table, which has one row per transaction, node and snapshot."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lower

from nodelens.operators.transactions import explode_authorizations

# Sentinel for a missing or undecodable transaction type when grouping by type.
UNKNOWN_TYPE = -1

_ATTRIBUTES = (
    "tx_type",
    "from_address",
    "nonce",
    "gas_limit",
    "gas_price",
    "max_fee_per_gas",
    "max_priority_fee_per_gas",
    "input_data_size_bytes",
)


def get_valid_observations(transactions: DataFrame) -> DataFrame:
    """Keep rows with a non-null hash and snapshot timestamp, and lowercase their addresses."""
    valid_df = transactions.filter(
        col("tx_hash").isNotNull() & col("snapshot_timestamp").isNotNull()
    )
    return valid_df.withColumns(
        {name: lower(name) for name in ("from_address", "to_address")}
    )


def distinct_transactions(transactions: DataFrame) -> DataFrame:
    """Return one row per transaction hash across all nodes, with ``first_seen``.

    Observations of a hash differ only if a record is corrupt. Each attribute takes its minimum non-null value.
    """
    min_aggs = (F.min(name).alias(name) for name in _ATTRIBUTES)
    return (
        get_valid_observations(transactions)
        .groupBy("tx_hash")
        .agg(F.min("snapshot_timestamp").alias("first_seen"), *min_aggs)
    )


def get_authorization_observations(transactions: DataFrame) -> DataFrame:
    """Return one row per set-code observation and ``authorization``, with its lowercased address as ``delegate``."""
    return explode_authorizations(get_valid_observations(transactions)).withColumn(
        "delegate", lower("authorization.address")
    )


def fee_cap() -> Column:
    """Return the maximum fee per gas, falling back to the gas price for transaction types 0 and 1."""
    return coalesce("max_fee_per_gas", "gas_price")


def first_last_seen_aggregates() -> tuple[Column, Column]:
    """Return the ``first_seen`` and ``last_seen`` aggregate expressions."""
    return F.min("snapshot_timestamp").alias("first_seen"), F.max(
        "snapshot_timestamp"
    ).alias("last_seen")
