"""Rules for classifying discarded transactions by their trace log messages."""

from typing import NamedTuple

from pyspark.sql import DataFrame


class Rule(NamedTuple):
    """Maps an invalid transaction to ``metric_name`` if its log line contains the substring ``needle``.

    If multiple rules match, the lowest ``rule_no`` takes precedence.
    """

    rule_no: int
    needle: str
    metric_name: str


# Log messages that identify each kind of pool event, in order of precedence.
EVENT_PHRASES = {
    "invalid": "Discarding invalid transaction",
    "underpriced": "Discarding freshly underpriced transaction",
    "replaced": "Discarding future transaction replacing pending tx",
}

# Metric names for events that are not classified by a rule.
FALLBACK_METRIC = "invalidation_other"
UNDERPRICED_METRIC = "mempool_underpriced"
REPLACED_METRIC = "mempool_replaced"

# Node error messages for invalid transactions and their metric names, in order of precedence.
DEFAULT_RULES = (
    Rule(1, "nonce too low", "invalidation_nonce_low"),
    Rule(2, "nonce too high", "invalidation_nonce_high"),
    Rule(3, "nonce has max value", "invalidation_nonce_max_value"),
    Rule(4, "intrinsic gas too low", "invalidation_intrinsic_gas"),
    Rule(
        5,
        "insufficient funds for gas * price + value",
        "invalidation_insufficient_funds",
    ),
    Rule(6, "transaction size", "invalidation_oversized_data"),
    Rule(7, "transaction gas price below minimum", "gas_price_below_min"),
    Rule(8, "max priority fee per gas higher than max fee per gas", "max_fee_too_high"),
    Rule(9, "insufficient gas for floor data gas cost", "insufficient_gas_for_floor"),
    Rule(10, "exceeds block gas limit", "exceeds_block_gas"),
    Rule(
        11,
        "set code tx must have at least one authorization tuple",
        "invalidation_auth_list_empty",
    ),
    Rule(
        12,
        "EIP-7702 transaction with empty auth list",
        "invalidation_auth_list_empty_7702",
    ),
    Rule(
        13,
        "EIP-7702 transaction cannot be used to create contract",
        "invalidation_setcode_tx_create",
    ),
    Rule(
        14,
        "EIP-7702 authorization chain ID mismatch",
        "invalidation_auth_wrong_chain_id",
    ),
    Rule(
        15,
        "EIP-7702 authorization has invalid signature",
        "invalidation_auth_sig_invalid",
    ),
    Rule(
        16,
        "EIP-7702 authorization destination is a contract",
        "invalidation_auth_destination_is_contract",
    ),
    Rule(
        17,
        "EIP-7702 authorization nonce does not match current account nonce",
        "invalidation_auth_nonce_mismatch",
    ),
    Rule(18, "gapped-nonce tx from delegated accounts", "invalidation_gapped_nonce"),
    Rule(
        19,
        "in-flight transaction limit reached for delegated accounts",
        "invalidation_tx_limit_reached",
    ),
    Rule(20, "authority already reserved", "invalidation_authority_reserved"),
)


def rules_from_table(rules_df: DataFrame) -> tuple[Rule, ...]:
    """Collect rules from a ``rule_no, needle, metric_name`` table so they can be inlined in the query plan."""
    return tuple(sorted(Rule(*row) for row in rules_df.select(*Rule._fields).collect()))
