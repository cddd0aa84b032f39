"""How set-code (EIP-7702) transactions are used. Every function takes the ``transactions`` table."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bool_or,
    col,
    count_distinct,
    count_if,
    desc,
    exists,
    explode,
    lit,
    lower,
    try_divide,
    when,
)

from nodelens.functions.quantities import hex_to_long
from nodelens.functions.times import utc_date
from nodelens.operators.ordered import magnitude_bucket, get_top_n, with_running_total
from nodelens.operators.percentiles import percentile, with_cumulative_frequency
from nodelens.operators.sightings import (
    UNKNOWN_TYPE,
    get_authorization_observations,
    distinct_transactions,
    fee_cap,
    first_last_seen_aggregates,
    get_valid_observations,
)
from nodelens.operators.transactions import SNAPSHOT_KEY
from nodelens.schemas import AUTHORIZATION_FIELDS, SET_CODE_TYPE
from nodelens.storage import checkpoint_df

# Delegating to this address clears a delegation.
ZERO_ADDRESS = "0x" + "0" * 40

# An authorization signed for this chain id is valid on every chain.
ANY_CHAIN = 0


def compute_daily_adoption(transactions: DataFrame) -> DataFrame:
    """Set-code's share of each day's new transactions, and how many senders have used it so far.

    Both windows run over daily totals, so they hold one row per calendar day at most.
    """
    set_code = col("tx_type") == SET_CODE_TYPE
    sender = col("sender")
    day = col("first_date")
    per_sender = (
        distinct_transactions(transactions)
        .groupBy(
            utc_date("first_seen").alias("first_date"),
            when(set_code, col("from_address")).alias("sender"),
        )
        .agg(F.count("*").alias("txs"), count_if(set_code).alias("set_code_txs"))
        .withColumn(
            "is_debut",
            sender.isNotNull() & (day == F.min(day).over(Window.partitionBy(sender))),
        )
    )
    daily = per_sender.groupBy(day).agg(
        F.sum("txs").alias("new_txs"),
        F.sum("set_code_txs").alias("set_code_txs"),
        (F.sum("set_code_txs") / F.sum("txs")).alias("set_code_share"),
        F.count(sender).alias("set_code_senders"),
        count_if("is_debut").alias("first_time_senders"),
    )
    return daily.withColumn(
        "senders_to_date", F.sum("first_time_senders").over(Window.orderBy(day))
    )


def profile_transaction_types(transactions: DataFrame) -> DataFrame:
    """Exact percentiles of gas, fees and calldata size per transaction type, each hash counted once."""
    measures = {
        "gas": col("gas_limit"),
        "fee_cap": fee_cap(),
        "tip": col("max_priority_fee_per_gas"),
        "calldata": col("input_data_size_bytes").cast("bigint"),
    }
    distinct = (
        distinct_transactions(transactions)
        .fillna(UNKNOWN_TYPE, ["tx_type"])
        .withColumns(measures)
    )
    distinct = checkpoint_df(distinct.select("tx_type", "from_address", *measures))
    frequencies = (
        distinct.unpivot("tx_type", list(measures), "measure", "value")
        .dropna(subset=["value"])
        .groupBy("tx_type", "measure", "value")
        .agg(F.count("*").alias("frequency"))
    )

    def of(measure: str, percent: int) -> Column:
        return percentile(when(col("measure") == measure, col("value")), percent)

    percentiles = (
        with_cumulative_frequency(frequencies, ["tx_type", "measure"], "value")
        .groupBy("tx_type")
        .agg(
            of("gas", 50).alias("gas_p50"),
            of("fee_cap", 50).alias("fee_cap_p50"),
            of("fee_cap", 95).alias("fee_cap_p95"),
            of("tip", 50).alias("tip_p50"),
            of("calldata", 50).cast("int").alias("calldata_p50"),
            of("calldata", 100).cast("int").alias("calldata_max"),
        )
    )
    sizes = distinct.groupBy("tx_type").agg(
        F.count("*").alias("txs"), count_distinct("from_address").alias("senders")
    )
    return sizes.join(percentiles, "tx_type")


def get_top_delegates(transactions: DataFrame, count: int = 100) -> DataFrame:
    """The contracts that the most authorizations delegate to, each list element of a hash counted once."""
    elements = get_authorization_observations(transactions).filter(
        col("delegate").isNotNull()
    )
    delegates = _aggregate_usage(
        elements,
        ["delegate"],
        count_distinct("tx_hash", "auth_index").alias("authorizations"),
    )
    return get_top_n(
        delegates, [desc("authorizations"), "delegate"], count, "delegate_rank"
    ).select(
        "delegate",
        "delegate_rank",
        "authorizations",
        "txs",
        "senders",
        "first_seen",
        "last_seen",
    )


def count_daily_revocations(transactions: DataFrame) -> DataFrame:
    """The authorizations that clear a delegation beside those that set one, by the day they were first seen.

    An authorization is a hash and a list position, however often it was seen. One whose address is not
    forty hex digits is unreadable.
    """
    delegate = col("delegate")
    clears = delegate == ZERO_ADDRESS
    is_address = delegate.rlike(r"\A0x[0-9a-f]{40}\z")
    return (
        get_authorization_observations(transactions)
        .groupBy("tx_hash", "auth_index")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("delegate", "from_address", "snapshot_timestamp")
            )
        )
        .groupBy(utc_date("snapshot_timestamp").alias("first_date"))
        .agg(
            count_if(clears).alias("clearing_auths"),
            count_if(is_address & ~clears).alias("setting_auths"),
            (F.count("*") - count_if(is_address)).alias("unreadable_auths"),
            try_divide(count_if(clears), count_if(is_address)).alias("clearing_share"),
            count_distinct(when(clears, col("tx_hash"))).alias("clearing_txs"),
            count_distinct(when(clears, col("from_address"))).alias("clearing_senders"),
        )
    )


def find_reused_authorizations(transactions: DataFrame) -> DataFrame:
    """The signed authorizations that occur in at least two different transactions."""
    fields = {
        "delegate" if member == "address" else column: lower(
            col("authorization")[member]
        )
        for member, column in AUTHORIZATION_FIELDS.items()
    }
    complete = get_authorization_observations(transactions).filter(
        ~_is_incomplete(col("authorization"))
    )
    return _aggregate_usage(complete.withColumns(fields), list(fields)).filter(
        col("txs") > 1
    )


def compute_list_size_distribution(transactions: DataFrame) -> DataFrame:
    """How many set-code transactions bundle each number of authorizations, and the gas they ask for.

    The shares are taken over one row per list size.
    """
    sizes = (
        get_valid_observations(transactions)
        .filter("is_eip7702")
        .groupBy("tx_hash")
        .agg(
            F.max("authorization_count").alias("list_size"),
            F.min("gas_limit").alias("gas"),
        )
        .groupBy("list_size")
        .agg(F.count("*").alias("txs"), avg("gas").alias("mean_gas"))
    )
    total = F.sum("txs").over(Window.partitionBy())
    return sizes.select(
        "list_size",
        "txs",
        (col("txs") / total).alias("share"),
        (F.sum("txs").over(Window.orderBy("list_size")) / total).alias(
            "cumulative_share"
        ),
        "mean_gas",
    )


def count_by_chain_scope(transactions: DataFrame) -> DataFrame:
    """Per day, the authorizations valid on any chain, on the transaction's own chain, or on another."""
    signed_for = col("signed_for")
    scope = (
        when(signed_for.isNull(), "unreadable")
        .when(signed_for == ANY_CHAIN, "any_chain")
        .when(signed_for == col("chain_id"), "own_chain")
        .otherwise("other_chain")
    )
    return (
        get_authorization_observations(transactions)
        .withColumn("signed_for", hex_to_long(col("authorization.chainId")))
        .select(
            "snapshot_date", scope.alias("scope"), "tx_hash", "auth_index", "delegate"
        )
        .distinct()
        .groupBy("snapshot_date", "scope")
        .agg(
            count_distinct("tx_hash", "auth_index").alias("authorizations"),
            count_distinct("tx_hash").alias("txs"),
            count_distinct("delegate").alias("delegates"),
        )
    )


def find_violations(transactions: DataFrame) -> DataFrame:
    """The rules that pooled set-code transactions break, as far as the transaction alone shows it."""
    authorizations = col("raw_authorization_list")

    def is_for_other_chain(element: Column) -> Column:
        return ~hex_to_long(element["chainId"]).isin(lit(ANY_CHAIN), col("chain_id"))

    checks = {
        "empty_list": col("authorization_count") == 0,
        "no_recipient": col("to_address").isNull(),
        "tip_above_cap": col("max_priority_fee_per_gas") > col("max_fee_per_gas"),
        "wrong_chain": exists(authorizations, is_for_other_chain),
        "incomplete_authorization": exists(authorizations, _is_incomplete),
    }
    shown = array_compact(
        array(*(when(broken, name) for name, broken in checks.items()))
    )
    return (
        get_valid_observations(transactions)
        .filter("is_eip7702")
        .withColumn("violation", explode(shown))
        .groupBy("tx_hash", "violation")
        .agg(
            F.min("snapshot_timestamp").alias("first_seen"),
            count_distinct("node_id").alias("nodes"),
        )
    )


def rank_tips(transactions: DataFrame) -> DataFrame:
    """Place the tip of each pending set-code transaction among all pending tips of its snapshot.

    Bids of other types are reduced to a count per tip, and a snapshot is ranked in ranges of tips.
    """
    tip = col("max_priority_fee_per_gas")
    total = col("total")
    bids = (
        get_valid_observations(transactions)
        .filter(col("pool_status") == "pending")
        .groupBy(*SNAPSHOT_KEY, "tx_hash")
        .agg(
            F.min(tip).alias("tip"),
            bool_or(col("is_eip7702") & tip.isNotNull()).alias("set_code"),
        )
        .filter(col("tip").isNotNull())
    )
    levels = bids.groupBy(
        *SNAPSHOT_KEY, "tip", when(col("set_code"), col("tx_hash")).alias("tx_hash")
    ).count()
    ranked = with_running_total(
        levels,
        SNAPSHOT_KEY,
        ["tip"],
        magnitude_bucket(col("tip"), leading_bits=3),
        "count",
    )
    return ranked.filter(col("tx_hash").isNotNull()).select(
        *SNAPSHOT_KEY,
        "tx_hash",
        "tip",
        total.alias("bids"),
        (total - col("running_total") + 1).alias("tip_rank"),
        try_divide("preceding_total", total - 1).alias("outbid_share"),
    )


def _is_incomplete(element: Column) -> Column:
    return reduce(
        operator.or_, (element[member].isNull() for member in AUTHORIZATION_FIELDS)
    )


def _aggregate_usage(elements: DataFrame, keys: list[str], *more: Column) -> DataFrame:
    """Transactions, senders and time span per key. Repeated sightings go first, as each distinct count copies rows."""
    once = elements.groupBy(*keys, "tx_hash", "auth_index", "from_address").agg(
        *first_last_seen_aggregates()
    )
    return once.groupBy(*keys).agg(
        *more,
        count_distinct("tx_hash").alias("txs"),
        count_distinct("from_address").alias("senders"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
