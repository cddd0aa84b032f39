"""Decode the all-string shredded transactions and summaries into the three typed mempool tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    greatest,
    lit,
    posexplode_outer,
    when,
)

from nodelens.functions.json_values import parse_strict, build_struct_ddl
from nodelens.functions.quantities import calldata_size, hex_to_int, hex_to_long
from nodelens.functions.times import parse_instant, utc_date
from nodelens.operators.columns import with_column_once
from nodelens.operators.keyed import skew_join
from nodelens.schemas import (
    AUTHORIZATION_LIST,
    RAW_AUTHORIZATION_LIST,
    SET_CODE_TYPE,
    SNAPSHOTS,
    TRANSACTION_FIELDS,
    TRANSACTIONS,
)

SNAPSHOT_KEY = ["node_id", "snapshot_timestamp"]

# The JSON fields that decode_transactions ignores, and those it requires.
_UNUSED_FIELDS = (
    "blockHash",
    "blockNumber",
    "transactionIndex",
    "accessList",
    "v",
    "r",
    "s",
    "yParity",
)
DECODED_FIELDS = {
    name: column
    for name, column in TRANSACTION_FIELDS.items()
    if name not in _UNUSED_FIELDS
}

_ARRAY_FIELDS = {
    "accessList": "array<string>",
    "authorizationList": RAW_AUTHORIZATION_LIST,
}


def transaction_schema(field_names: Iterable[str]) -> str:
    """Return the struct DDL for the given transaction fields. All are strings except the two arrays."""
    return build_struct_ddl(
        {name: _ARRAY_FIELDS.get(name, "string") for name in field_names}
    )


def parse_transaction_fields(json_text: Column, field_names: Iterable[str]) -> Column:
    """Parse a transaction JSON object, returning null for other input. A malformed array affects only that field."""
    lenient_schema = build_struct_ddl(
        {name: "variant" if name in _ARRAY_FIELDS else "string" for name in field_names}
    )
    schema = transaction_schema(field_names)
    return coalesce(
        parse_strict(json_text, schema),
        parse_strict(json_text, lenient_schema).try_cast(schema),
    )


def field_columns(
    transaction: Column, field_to_column: Mapping[str, str]
) -> list[Column]:
    """Return the fields of a parsed transaction, aliased to their column names."""
    return [
        (
            transaction[name].cast(AUTHORIZATION_LIST)
            if name == "authorizationList"
            else transaction[name]
        ).alias(column)
        for name, column in field_to_column.items()
    ]


def is_set_code(type_hex: Column) -> Column:
    """Return whether the transaction type decodes to 4, or null if it cannot be decoded."""
    return hex_to_int(type_hex) == SET_CODE_TYPE


def decode_transactions(shredded: DataFrame, *extra_columns: str) -> DataFrame:
    """Decode each shredded row into a ``transactions`` row, passing through ``extra_columns``.

    Fields that cannot be decoded become null. The transaction value stays a hex string, as it may need 256 bits.
    """
    df = _with_snapshot_time(shredded).withColumn(
        "tx_type", hex_to_int(col("type_hex"))
    )
    is_eip7702 = col("tx_type") == SET_CODE_TYPE
    quantity_columns = (
        "gas_price",
        "max_fee_per_gas",
        "max_priority_fee_per_gas",
        "nonce",
        "chain_id",
    )
    decoded = df.withColumns(
        {
            **{name: hex_to_long(col(name)) for name in quantity_columns},
            "gas_limit": hex_to_long(col("gas")),
            "tx_type_hex": col("type_hex"),
            "input_data_size_bytes": calldata_size(col("input_data")),
            "is_eip7702": is_eip7702,
            "raw_authorization_list": col("authorization_list").cast(
                RAW_AUTHORIZATION_LIST
            ),
            "authorization_count": coalesce(
                when(is_eip7702, array_size("authorization_list")), lit(0)
            ),
        }
    )
    return decoded.select(*TRANSACTIONS.columns, *extra_columns)


def explode_authorizations(transactions: DataFrame) -> DataFrame:
    """Explode each set-code transaction into one row per ``authorization``, with a zero-based ``auth_index``."""
    elements = posexplode_outer("raw_authorization_list").alias(
        "auth_index", "authorization"
    )
    return (
        transactions.filter("is_eip7702")
        .select("*", elements)
        .filter(col("auth_index").isNotNull())
    )


def decode_authorizations(transactions: DataFrame) -> DataFrame:
    """Build the ``authorizations`` table, which has each authorization's delegate address but not its signature."""
    return explode_authorizations(transactions).select(
        "node_id",
        "tx_hash",
        "snapshot_timestamp",
        "snapshot_date",
        "auth_index",
        hex_to_long(col("authorization.chainId")).alias("auth_chain_id"),
        col("authorization.address").alias("auth_address_delegating_to"),
        hex_to_long(col("authorization.nonce")).alias("auth_nonce"),
    )


def decode_summaries(shredded: DataFrame) -> DataFrame:
    """Parse the timestamp of each snapshot summary and add its UTC date. Node-reported counts are unchanged."""
    return _with_snapshot_time(shredded)


def has_pool_transactions() -> Column:
    """Return whether a summary has a positive count, never null. A failed poll looks the same as an empty pool."""
    return greatest("pending_count", "queued_count", lit(0)) > 0


def count_set_code_transactions(transactions: DataFrame) -> DataFrame:
    """Count set-code transactions, pending or queued, per node and snapshot timestamp."""
    return (
        transactions.filter("is_eip7702")
        .groupBy(*SNAPSHOT_KEY)
        .agg(count("*").alias("type4_tx_count"))
    )


def with_set_code_counts(summaries: DataFrame, counts: DataFrame) -> DataFrame:
    """Build the ``snapshots`` table by left-joining decoded summaries to set-code counts, defaulting to 0."""
    joined = skew_join(summaries, counts, SNAPSHOT_KEY, "left")
    return joined.fillna(0, ["type4_tx_count"]).select(*SNAPSHOTS.columns)


def _with_snapshot_time(df: DataFrame) -> DataFrame:
    parsed = with_column_once(
        df, "snapshot_timestamp", parse_instant(col("snapshot_timestamp"))
    )
    return parsed.withColumn("snapshot_date", utc_date("snapshot_timestamp"))
