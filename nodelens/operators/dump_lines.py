"""Parsing one line of a pool dump.

A dump line is a JSON object with ``timestamp``, ``pending_count``, ``queued_count`` and
``snapshot``, or with ``timestamp`` and ``error`` after a failed poll. The snapshot, called the
payload here, maps pool > sender > nonce to a transaction. It is an object, or a string holding one.

A regular line is parsed once, straight into its final type. Only the others are parsed again, level
by level if need be, so that a stray value costs nothing but itself. All of it is a single
expression: a line may have hundreds of megabytes, and each step of a plan would keep its own copy.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    exists,
    flatten,
    length,
    lit,
    map_values,
    octet_length,
    struct,
    substring,
    transform,
    transform_values,
    when,
)

from nodelens.functions.binding import bind
from nodelens.functions.json_syntax import (
    escape_deep_nesting,
    escape_floats,
    unescape_deep_nesting,
    restore_fractions,
    describe_syntax_error,
)
from nodelens.functions.json_values import (
    ANY_OBJECT,
    is_json,
    is_json_object,
    infer_member_type,
    member_values,
    nested_objects,
    parse_partial,
    parse_strict,
    build_struct_ddl,
    to_integer,
)
from nodelens.functions.text import strip
from nodelens.operators.transactions import (
    DECODED_FIELDS,
    transaction_schema,
    parse_transaction_fields,
)
from nodelens.schemas import POOL_STATUSES

# How much of a line is quoted when it is reported.
EXCERPT_CHARS = 200

_TEXT_FIELDS = {"timestamp": "string", "error": "string"}
_COUNT_FIELDS = {"pending_count": "variant", "queued_count": "variant"}


@dataclass(frozen=True)
class SizeLimits:
    """In characters: a longer line is reported, and a longer encoded payload is not parsed."""

    line_warning: int = 50 * 2**20
    encoded_payload: int = 200 * 2**20


DEFAULT_LIMITS = SizeLimits()


class ParseMode(NamedTuple):
    """How much of each transaction to keep: its type, and how to get that from the object's text."""

    kind: str
    from_text: Callable[[Column], Column]


PRESENCE_ONLY = ParseMode(ANY_OBJECT, lambda text: parse_partial(text, ANY_OBJECT))
PARSED_FIELDS = ParseMode(
    transaction_schema(DECODED_FIELDS),
    lambda text: parse_transaction_fields(text, DECODED_FIELDS),
)
JSON_TEXT = ParseMode("string", lambda text: text)


@dataclass(frozen=True, eq=False)
class DumpLine:
    """What can be said about a line, as expressions. Only those that are used are computed.

    ``text`` is the stripped line. ``pools`` is the payload as nested maps, with null for whatever is
    no object; it is null itself if the payload is unusable.
    """

    text: Column
    pools: Column
    _regular: Column
    _irregular: Column
    _payload: "_IrregularPayload"
    _limits: SizeLimits

    @cached_property
    def is_record(self) -> Column:
        """Whether the line is one JSON object."""
        return self._regular.isNotNull() | self._irregular.isNotNull()

    @cached_property
    def line_chars(self) -> Column:
        """The length of the stripped line."""
        return length(self.text).cast("bigint")

    @property
    def snapshot_timestamp(self) -> Column:
        """The time of the poll as written."""
        return self._member("timestamp")

    @property
    def pending_count(self) -> Column:
        """The node's own count of pending transactions; 0 if it is missing or unreadable."""
        return self._count("pending_count")

    @property
    def queued_count(self) -> Column:
        """The node's own count of queued transactions; 0 if it is missing or unreadable."""
        return self._count("queued_count")

    @property
    def error(self) -> Column:
        """Why the poll failed, or null."""
        return self._member("error")

    @property
    def payload_chars(self) -> Column:
        """The length of a payload that is a string, else null."""
        return when(self._payload.is_string, length(self._payload.text)).cast("bigint")

    @property
    def payload_form(self) -> Column:
        """One of ``object``, ``encoded``, ``bad_string``, ``missing`` and ``other``."""
        usable = self.pools.isNotNull()
        return (
            when(
                self._payload.is_string, when(usable, "encoded").otherwise("bad_string")
            )
            .when(usable, "object")
            .when(self._payload.text.isNull(), "missing")
            .otherwise("other")
        )

    @property
    def transactions(self) -> Column:
        """The ``pool_status`` and ``body`` of every pending or queued transaction."""

        def tagged(status: str) -> Column:
            tag = lit(status).alias("pool_status")
            return transform(
                array_compact(self.entries(status)),
                lambda body: struct(tag, body.alias("body")),
            )

        return concat(*map(tagged, POOL_STATUSES))

    @property
    def rejection(self) -> Column:
        """Why a line that is not blank is no record: ``malformed`` or ``not_object``; else null."""
        reason = when(is_json(self.text), "not_object").otherwise("malformed")
        return when((self.text != "") & ~self.is_record, reason)

    @property
    def issues(self) -> Column:
        """What there is to report: why the line or its payload is skipped, and whether it is a ``large_line``.

        Each issue has a ``problem``, the ``payload_type``, an ``excerpt`` from the start of the payload if that
        is a bad string and else of the line, a ``parser_error``, and ``line_chars``.
        """
        payload = self._payload

        def issue(problem: Column, payload_type: Column, text: Column) -> Column:
            return struct(
                problem.alias("problem"),
                payload_type.alias("payload_type"),
                substring(text, 1, EXCERPT_CHARS).alias("excerpt"),
                when(problem.endswith("malformed"), describe_syntax_error(text)).alias(
                    "parser_error"
                ),
                self.line_chars.alias("line_chars"),
            )

        def listed(payload_type: Column) -> Column:
            skipped = (
                when(~self.is_record, self.rejection)
                .when(self.pools.isNotNull(), None)
                .when(payload_type.isNull(), "no_payload")
                .when(payload_type != "string", "wrong_type")
                .when(
                    _is_longer_than(payload.text, self._limits.encoded_payload),
                    "payload_too_large",
                )
                .when(is_json(payload.text), "payload_not_object")
                .otherwise("payload_malformed")
            )
            warning = when(
                _is_longer_than(self.text, self._limits.line_warning), "large_line"
            )
            return transform(
                array_compact(array(skipped, warning)),
                lambda problem: issue(
                    problem,
                    payload_type,
                    when(problem.startswith("payload_"), payload.text).otherwise(
                        self.text
                    ),
                ),
            )

        return bind(when(self.pools.isNull(), payload.json_type), listed)

    def senders(self, status: str) -> Column:
        """One element per sender of a pool: its transactions by nonce, or null if it is no object."""
        return coalesce(member_values(self.pools[status]), array())

    def entries(self, status: str) -> Column:
        """One element per sender and nonce of a pool: the transaction, or null if it is no object."""
        return flatten(transform(array_compact(self.senders(status)), member_values))

    def _member(self, name: str) -> Column:
        return coalesce(self._regular[name], self._irregular[name])

    def _count(self, name: str) -> Column:
        return coalesce(to_integer(self._member(name)), lit(0))


def parse_line(
    raw_text: Column,
    use: Callable[[DumpLine], Column],
    detail: ParseMode,
    limits: SizeLimits,
) -> Column:
    """The value that ``use`` derives from the parsed line."""
    pools_type = f"map<string, map<string, map<string, {detail.kind}>>>"

    def first_attempt(text: Column) -> Column:
        regular = _parse_strict(text, _record_schema(pools_type), detail)
        return bind(regular, lambda parsed: second_attempt(text, parsed))

    def second_attempt(text: Column, regular: Column) -> Column:
        return bind(
            when(regular.isNull(), _parse_record_fallback(text)),
            lambda parsed: settle(text, regular, parsed),
        )

    def settle(text: Column, regular: Column, irregular: Column) -> Column:
        payload = _IrregularPayload(
            irregular["snapshot"],
            infer_member_type(text, "snapshot", irregular["snapshot"]),
        )
        is_too_large = (
            _is_longer_than(payload.text, limits.encoded_payload) & payload.is_string
        )
        reparsed = coalesce(
            _parse_strict(payload.text, pools_type, detail),
            _parse_by_level(payload.text, detail),
        )
        pools = coalesce(regular["snapshot"], when(~is_too_large, reparsed))
        if detail is JSON_TEXT:
            pools = bind(pools, lambda parsed: _extract_raw_transactions(text, parsed))
        return bind(
            pools,
            lambda parsed: use(
                DumpLine(text, parsed, regular, irregular, payload, limits)
            ),
        )

    return bind(raw_text, lambda raw: bind(strip(raw), first_attempt))


class _IrregularPayload(NamedTuple):
    """The payload of a line that needed the second attempt. For any other line both fields are null."""

    text: Column
    json_type: Column

    @property
    def is_string(self) -> Column:
        return self.json_type == "string"


def _record_schema(payload_type: str) -> str:
    return build_struct_ddl({**_TEXT_FIELDS, "snapshot": payload_type, **_COUNT_FIELDS})


def _parse_record_fallback(text: Column) -> Column:
    """Any JSON object, with its payload as text. A count that no variant can hold costs only that count."""
    record = parse_partial(
        _parse_shallow_object(text),
        build_struct_ddl({**_TEXT_FIELDS, "snapshot": "string"}),
    )
    for name, kind in _COUNT_FIELDS.items():
        record = bind(
            record,
            lambda r: r.withField(
                name, parse_partial(text, build_struct_ddl({name: kind}))[name]
            ),
        )
    return coalesce(parse_strict(text, _record_schema("string")), record)


def _parse_shallow_object(text: Column) -> Column:
    """A JSON object whose members can all be read as text, however deep they were; null for any other text."""
    return when(is_json_object(text), escape_deep_nesting(text))


def _extract_raw_transactions(line: Column, pools: Column) -> Column:
    """The texts of the transactions that are objects, with every number as the line spells it.

    The parser rounds a fraction to a double. The rare line in which it may have done so is parsed again
    with its fractions hidden, first in the line and then in the payload, which may have been a string.
    """
    texts = map_values(pools)
    for _ in range(2):
        texts = flatten(transform(array_compact(texts), map_values))
    may_be_rounded = exists(
        texts, lambda text: text.contains(".") | text.contains("Infinity")
    )
    payload = escape_floats(
        parse_partial(escape_floats(line), build_struct_ddl({"snapshot": "string"}))[
            "snapshot"
        ]
    )
    objects = _map_transactions(
        pools,
        lambda level: level,
        lambda tx: when(tx.startswith("{"), unescape_deep_nesting(tx)),
    )
    return coalesce(
        when(
            may_be_rounded,
            _map_transactions(payload, nested_objects, restore_fractions),
        ),
        objects,
    )


def _parse_strict(text: Column, kind: str, detail: ParseMode) -> Column:
    """Parse in one pass; null if anything is out of place."""
    parsed = parse_strict(text, kind)
    if detail is not JSON_TEXT:
        return parsed
    # Kept as text, a string that starts with a brace could pass for a transaction.
    return when(~text.contains('"{') & ~text.contains(r'"\u007'), parsed)


def _parse_by_level(payload: Column, detail: ParseMode) -> Column:
    return _map_transactions(
        _parse_shallow_object(payload), nested_objects, detail.from_text
    )


def _map_transactions(
    level: Column,
    members_of: Callable[[Column], Column],
    convert: Callable[[Column], Column],
    depth: int = 3,
) -> Column:
    """Descend through pools, senders and nonces, and convert what lies below."""
    if depth == 0:
        return convert(level)
    return transform_values(
        members_of(level),
        lambda _, below: _map_transactions(below, members_of, convert, depth - 1),
    )


def _is_longer_than(text: Column, chars: int) -> Column:
    """Counting characters walks the text, so the byte count settles the common case first."""
    return (octet_length(text) > chars) & (length(text) > chars)
