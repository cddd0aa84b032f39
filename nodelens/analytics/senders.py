"""Sender activity in the transaction pool. Every function takes the ``transactions`` table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    get,
    lag,
    lower,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    try_divide,
)

from nodelens.functions.times import HOUR, period_number
from nodelens.functions.wide_integers import (
    limbs_to_decimal_string,
    split_into_limbs,
    normalize_uint256_hex,
)
from nodelens.operators.columns import filter_not_null
from nodelens.operators.ordered import with_previous
from nodelens.operators.sightings import (
    distinct_transactions,
    fee_cap,
    get_valid_observations,
)
from nodelens.operators.transactions import SNAPSHOT_KEY

# Nonces are bucketed into blocks of 2^12 consecutive values.
_NONCE_BLOCK_BITS = 12


def find_replacements(transactions: DataFrame) -> DataFrame:
    """Find transactions that replaced an earlier one with the same sender and nonce, and compute the fee bump."""
    partition_cols = ["from_address", "nonce"]
    order_cols = ["first_seen", "tx_hash"]
    unique_txs = distinct_transactions(transactions).dropna(subset=partition_cols)
    unique_txs = unique_txs.select(
        *partition_cols, *order_cols, "tx_type", fee_cap().alias("fee_cap")
    )
    tx_pairs = with_previous(
        unique_txs, partition_cols, order_cols, period_number("first_seen", HOUR)
    )
    return tx_pairs.filter(col("position") > 1).select(
        col("tx_hash").alias("new_hash"),
        col("previous.tx_hash").alias("old_hash"),
        *partition_cols,
        (col("position") - 1).cast("int").alias("replacement_no"),
        col("first_seen").alias("replaced_at"),
        col("previous.tx_type").alias("old_type"),
        col("tx_type").alias("new_type"),
        col("previous.fee_cap").alias("old_fee_cap"),
        col("fee_cap").alias("new_fee_cap"),
        try_divide("fee_cap", "previous.fee_cap").alias("fee_ratio"),
    )


def find_nonce_gaps(transactions: DataFrame) -> DataFrame:
    """Find gaps between each sender's nonces in a snapshot, and count the later nonces blocked by each gap.

    Each window partition has one row per nonce block, regardless of how many transactions the sender has in the pool.
    """
    keys = [*SNAPSHOT_KEY, "from_address"]
    nonces = col("nonces")
    running_window = Window.partitionBy("from_address", *SNAPSHOT_KEY).orderBy("block")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    nonce_blocks = (
        filter_not_null(transactions, "nonce")
        .dropna(subset=keys)
        .groupBy(
            lower("from_address").alias("from_address"),
            *SNAPSHOT_KEY,
            shiftright("nonce", _NONCE_BLOCK_BITS).alias("block"),
        )
        .agg(sort_array(collect_set("nonce")).alias("nonces"))
        .withColumns(
            {
                "before_block": lag(array_max(nonces)).over(running_window),
                "after_block": F.sum(size(nonces)).over(full_window)
                - F.sum(size(nonces)).over(running_window),
            }
        )
    )
    prev_nonce = coalesce(get(nonces, col("index") - 1), "before_block")
    return (
        nonce_blocks.select("*", posexplode(nonces).alias("index", "nonce"))
        .filter(col("nonce") - prev_nonce > 1)
        .select(
            *keys,
            (prev_nonce + 1).alias("gap_start"),
            (col("nonce") - 1).alias("gap_end"),
            (size(nonces) - col("index") + col("after_block")).alias("blocked_nonces"),
        )
    )


def compute_concentration(transactions: DataFrame) -> DataFrame:
    """Compute the top sender, its share of the pool, and the Herfindahl-Hirschman index (HHI) per snapshot."""
    sender_txs = col("size")
    pool_txs = F.sum("size")
    return (
        _get_observations_with_sender(transactions)
        .groupBy(*SNAPSHOT_KEY, "from_address")
        .agg(count_distinct("tx_hash").alias("size"))
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            count("*").alias("senders"),
            pool_txs.alias("pool_txs"),
            F.min(struct(-sender_txs, "from_address"))["from_address"].alias(
                "top_sender"
            ),
            (F.max(sender_txs) / pool_txs).alias("top_share"),
            (F.sum(F.pow(sender_txs, 2)) / F.pow(pool_txs, 2)).alias("concentration"),
        )
    )


def compute_value_totals(transactions: DataFrame) -> DataFrame:
    """Compute the exact sum and maximum of each sender's 256-bit transaction values, as decimal strings."""
    value = col("value")
    limb_sums = {
        f"limb_{index}": F.sum(limb)
        for index, limb in enumerate(split_into_limbs(value))
    }
    sender_totals = (
        _get_observations_with_sender(transactions)
        .groupBy("tx_hash", "from_address")
        .agg(F.min(normalize_uint256_hex(col("value_hex"))).alias("value"))
        .groupBy("from_address")
        .agg(
            count("*").alias("txs"),
            count_if(value.isNull()).alias("unreadable_txs"),
            F.max(value).alias("greatest"),
            *(total.alias(name) for name, total in limb_sums.items()),
        )
    )
    return sender_totals.select(
        "from_address",
        "txs",
        "unreadable_txs",
        limbs_to_decimal_string([col(name) for name in limb_sums]).alias("total_value"),
        limbs_to_decimal_string(split_into_limbs(col("greatest"))).alias("max_value"),
    )


def _get_observations_with_sender(transactions: DataFrame) -> DataFrame:
    return get_valid_observations(transactions).filter(col("from_address").isNotNull())
