"""Field mappings for raw transactions and schemas for the six output tables."""

from dataclasses import dataclass, replace

from nodelens.operators.merges import (
    Merge,
    merge_by_sum,
    keeping_all,
    merge_keep_first,
    merge_group_totals,
)

# Known JSON fields of a mempool transaction, as returned by the node, mapped to column names.
TRANSACTION_FIELDS = {
    "blockHash": "block_hash",
    "blockNumber": "block_number",
    "from": "from_address",
    "gas": "gas",
    "gasPrice": "gas_price",
    "maxFeePerGas": "max_fee_per_gas",
    "maxPriorityFeePerGas": "max_priority_fee_per_gas",
    "hash": "tx_hash",
    "input": "input_data",
    "nonce": "nonce",
    "to": "to_address",
    "transactionIndex": "transaction_index",
    "value": "value_hex",
    "type": "type_hex",
    "accessList": "access_list",
    "chainId": "chain_id",
    "v": "v",
    "r": "r",
    "s": "s",
    "yParity": "y_parity",
    "authorizationList": "authorization_list",
}

# JSON fields of an authorizationList element, mapped to struct field names.
AUTHORIZATION_FIELDS = {
    "chainId": "chain_id",
    "address": "address",
    "nonce": "nonce",
    "yParity": "y_parity",
    "r": "r",
    "s": "s",
}

# Lineage fields added to every transaction during shredding, mapped to column names.
LINEAGE_FIELDS = {
    "_snapshot_timestamp": "snapshot_timestamp",
    "_original_source_file": "original_source_file",
    "_pool_status": "pool_status",
}

# Fields of a shredded snapshot summary, mapped to data types.
SUMMARY_FIELDS = {
    "snapshot_timestamp": "string",
    "pending_count": "bigint",
    "queued_count": "bigint",
    "original_source_file": "string",
}

POOL_STATUSES = ("pending", "queued")

# The transaction type that EIP-7702 assigns to set-code transactions.
SET_CODE_TYPE = 4


def _string_struct_array_type(field_names) -> str:
    return "array<struct<" + ", ".join(f"{name}: string" for name in field_names) + ">>"


RAW_AUTHORIZATION_LIST = _string_struct_array_type(AUTHORIZATION_FIELDS)
AUTHORIZATION_LIST = _string_struct_array_type(AUTHORIZATION_FIELDS.values())


@dataclass(frozen=True)
class Table:
    """A Parquet table definition: folder name, column types, partitioning and sort order.

    ``merge`` combines rows across micro-batches when the table is written by a stream.
    """

    name: str
    columns: dict[str, str]
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    merge: Merge = keeping_all

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def path(self, base: str) -> str:
        """Return the table's path under ``base``."""
        return f"{base.rstrip('/')}/{self.name}"

    def with_column(self, name: str, data_type: str) -> "Table":
        """Return a copy with an additional column. Readers using the original schema ignore that column."""
        return replace(self, columns={**self.columns, name: data_type})


TRANSACTIONS = Table(
    "transactions",
    {
        "node_id": "bigint",
        "tx_hash": "string",
        "snapshot_timestamp": "timestamp",
        "tx_type_hex": "string",
        "tx_type": "int",
        "from_address": "string",
        "to_address": "string",
        "gas_limit": "bigint",
        "gas_price": "bigint",
        "max_fee_per_gas": "bigint",
        "max_priority_fee_per_gas": "bigint",
        "value_hex": "string",
        "nonce": "bigint",
        "input_data_size_bytes": "int",
        "is_eip7702": "boolean",
        "raw_authorization_list": RAW_AUTHORIZATION_LIST,
        "authorization_count": "int",
        "snapshot_date": "date",
        "original_source_file": "string",
        "pool_status": "string",
        "chain_id": "bigint",
    },
    partition_by=("snapshot_date",),
)

AUTHORIZATIONS = Table(
    "authorizations",
    {
        "node_id": "bigint",
        "tx_hash": "string",
        "snapshot_timestamp": "timestamp",
        "snapshot_date": "date",
        "auth_index": "int",
        "auth_chain_id": "bigint",
        "auth_address_delegating_to": "string",
        "auth_nonce": "bigint",
    },
    partition_by=("snapshot_date",),
)

SNAPSHOTS = Table(
    "snapshots",
    {
        "node_id": "bigint",
        "snapshot_timestamp": "timestamp",
        "pending_count": "bigint",
        "queued_count": "bigint",
        "type4_tx_count": "bigint",
        "original_source_file": "string",
        "snapshot_date": "date",
    },
    partition_by=("snapshot_date",),
    merge=merge_group_totals(
        ["node_id", "snapshot_timestamp", "snapshot_date"], "type4_tx_count"
    ),
)

GETH_METRICS = Table(
    "geth_metrics",
    {
        "node_id": "bigint",
        "timestamp": "string",
        "metric_category": "string",
        "metric_name": "string",
        "count": "bigint",
        "source_file": "string",
    },
    sort_by=("timestamp", "node_id", "metric_name", "source_file"),
    merge=merge_by_sum("count"),
)

GETH_METRICS_SUMMARY = Table(
    "geth_metrics_summary",
    {
        "node_id": "bigint",
        "timestamp": "string",
        "metric_category": "string",
        "metric_name": "string",
        "total_count": "bigint",
    },
    partition_by=("metric_name",),
    sort_by=("timestamp", "node_id"),
    merge=merge_by_sum("total_count"),
)

MEMSTATS = Table(
    "memstats",
    {
        "node_id": "bigint",
        "timestamp": "string",
        "alloc_bytes": "bigint",
        "sys_bytes": "bigint",
        "num_gc": "bigint",
        "source_file": "string",
    },
    sort_by=("timestamp", "node_id"),
    merge=merge_keep_first(["node_id", "timestamp"], ["source_file"]),
)

# Data quality log of skipped dump lines, skipped payloads and oversized lines.
LINE_ISSUES = Table(
    "line_issues",
    {
        "node_id": "bigint",
        "file_path": "string",
        "line_no": "bigint",
        "problem": "string",
        "payload_type": "string",
        "excerpt": "string",
        "parser_error": "string",
        "line_chars": "bigint",
    },
)

MEMPOOL_TABLES = (TRANSACTIONS, AUTHORIZATIONS, SNAPSHOTS)
ALL_TABLES = (*MEMPOOL_TABLES, GETH_METRICS, GETH_METRICS_SUMMARY, MEMSTATS)
