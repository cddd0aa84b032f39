"""Strict JSON parsing on top of Spark's permissive parser.

By default, ``from_json`` accepts single quotes, ``NaN`` and trailing text, returns partial results
for malformed values, and rejects long strings and deep nesting. A truncated or concatenated
log line would then be treated as a valid record, and a large encoded pool would be dropped.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    from_json,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    transform_values,
    try_variant_get,
    when,
)

from nodelens.functions.binding import bind
from nodelens.functions.quantities import hex_to_long

# A schema that matches any JSON object and discards its fields.
ANY_OBJECT = "struct<_unused: string>"

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": str(2**31 - 1),
    "columnNameOfCorruptRecord": "_damaged",
}

# The parser reaches the wrapper's sentinel field, preceded by a single-element array, only if the
# wrapped text is exactly one JSON value.
_WRAPPER_PREFIX = '{"_frame":{"_frame_value":['
_WRAPPER_SUFFIX = '],"_frame_end":[]}}'


def build_struct_ddl(members: Mapping[str, str]) -> str:
    """Build a struct DDL string from a mapping of field names to data types."""
    return (
        "struct<"
        + ", ".join(f"`{name}`: {data_type}" for name, data_type in members.items())
        + ">"
    )


def parse_partial(text: Column, schema: str) -> Column:
    """Parse text known to be valid JSON. Fields that do not match the schema become null."""
    return from_json(text, schema, _OPTIONS)


def parse_strict(text: Column, schema: str) -> Column:
    """Parse in one pass, returning null unless the text is exactly one JSON value that fully matches ``schema``."""
    return _parse_single_value(text, schema)[0]


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value."""
    return _parse_single_value(text, "string").isNotNull()


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one JSON object."""
    return parse_strict(text, ANY_OBJECT).isNotNull()


def _parse_single_value(text: Column, schema: str) -> Column:
    """Parse into a single-element array, or null on failure. The array distinguishes JSON null from a failure."""
    wrapped = concat(lit(_WRAPPER_PREFIX), text, lit(_WRAPPER_SUFFIX))
    parsed = parse_partial(
        wrapped,
        build_struct_ddl(
            {"_frame": f"map<string, array<{schema}>>", "_damaged": "string"}
        ),
    )

    def unwrap_if_valid(result: Column) -> Column:
        wrapper = result["_frame"]
        values = wrapper["_frame_value"]
        is_complete = (size(wrapper) == 2) & wrapper["_frame_end"].isNotNull()
        return when(
            result["_damaged"].isNull() & is_complete & (size(values) == 1), values
        )

    return bind(parsed, unwrap_if_valid)


def nested_objects(text: Column) -> Column:
    """Map each key of a JSON object to its value's JSON text if the value is an object, otherwise to null.

    When parsed as a string, a JSON-encoded object is indistinguishable from a nested object. Such strings
    are therefore prefixed with a NUL while this level is parsed.
    """
    marked = regexp_replace(text, r'(:\s*")(?=[{\\])', r"$1\\u0000")
    return transform_values(
        parse_strict(marked, "map<string, string>"),
        lambda _, value: when(
            value.startswith("{"), replace(value, lit(r':"\u0000'), lit(':"'))
        ),
    )


def member_values(members: Column) -> Column:
    """Return a parsed object's values, keeping the first per key, since the parser retains duplicate keys."""
    distinct_keys = array_distinct(map_keys(members))
    has_unique_keys = (size(members) < 2) | (size(distinct_keys) == size(members))
    return when(has_unique_keys, map_values(members)).otherwise(
        transform(distinct_keys, lambda key: members[key])
    )


def is_string(value: Column) -> Column:
    """Check whether a variant holds a JSON string."""
    return schema_of_variant(value) == "STRING"


def infer_member_type(parent_json: Column, field_name: str, text: Column) -> Column:
    """Infer the JSON type of a field that was extracted as ``text``. Return null if ``text`` is null.

    The extracted text does not show whether the value was quoted, so the field is parsed again from
    its parent using the apparent type. That fails only if the value is a string.
    """

    def confirm_type(data_type: str, json_type: str) -> Column:
        matches_type = parse_partial(
            parent_json, build_struct_ddl({field_name: data_type})
        )[field_name].isNotNull()
        return when(matches_type, json_type).otherwise("string")

    return (
        when(text.startswith("{"), confirm_type(ANY_OBJECT, "object"))
        .when(text.startswith("["), confirm_type("array<string>", "array"))
        .when(text.isin("true", "false"), confirm_type("boolean", "boolean"))
        .when(text.isNotNull(), confirm_type("double", "number"))
    )


def to_integer(value: Column) -> Column:
    """Cast a variant to bigint, returning null on failure.

    Numbers are truncated toward zero, booleans become 1 or 0, and strings must contain a decimal integer.
    """
    # The cast alone would also accept a string with padding around its digits.
    is_unpadded = try_variant_get(value, "$", "string").rlike(r"\A[!-~]+\z")
    return when(is_unpadded, try_variant_get(value, "$", "bigint"))


def to_count(value: Column) -> Column:
    """Parse a count from a node response, given as a number, a decimal integer string or a hex quantity."""
    count = coalesce(
        hex_to_long(try_variant_get(value, "$", "string")), to_integer(value)
    )
    return when(schema_of_variant(value) != "BOOLEAN", count)


def to_json_with_nulls(members: Mapping[str, Column]) -> Column:
    """Serialize the given fields as a JSON object, including null fields."""
    return to_json(
        struct(*(value.alias(name) for name, value in members.items())),
        {"ignoreNullFields": "false"},
    )
