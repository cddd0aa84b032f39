"""Template mining on trace logs, to find event types that no known phrase matches.

Tokens containing a digit are masked first, which reduces the lines to a few distinct patterns (``shape``)
before any shuffle. The remaining variable tokens are inferred from these patterns: among messages with
the same token count and first token, a position is variable if it has many distinct tokens.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    posexplode,
    regexp_replace,
    sha2,
    size,
    split,
    transform,
    trim,
    unhex,
    when,
)

from nodelens.operators.keyed import skew_join
from nodelens.operators.traces import classify_events, parse_trace_lines
from nodelens.storage import checkpoint_df

WILDCARD, ANY_ENDING = "<*>", "<...>"

# Maximum prefix length, in tokens, used to group rare templates.
_MAX_PREFIX_TOKENS = 32

# Matches the prefix of a standard such as EIP-7702 or ERC-20, whose number must not be masked as a parameter.
_STANDARD_PREFIX_PATTERN = "[A-Z]{3}-"

# Cheap first-pass mask applied to every line. The full pattern below runs once per distinct result.
_NUMBER_PATTERN = rf"\d(?<!\d\d|{_STANDARD_PREFIX_PATTERN}\d)[0-9a-zA-Z.]*"

# Matches hashes, numbers, durations and similar values, including long hex strings with no digits.
_PARAMETER_PATTERN = (
    rf"(?<!{_STANDARD_PREFIX_PATTERN})"
    + r"(?<![\p{L}\d.])(?:[\p{L}.]*+\d[\p{L}\d.]*|[a-f]{12,}\b)"
)

# Split after each space or equals sign, keeping the delimiter so that concatenating the tokens restores the message.
_TOKEN_BOUNDARY = r"(?<=[ =])(?=.)"

_TOKEN_POSITION_KEY = ["length", "first_token", "position"]


def mine_templates(
    lines: DataFrame,
    min_variants: int = 12,
    min_constant_share: float = 0.1,
    min_lines: int = 10,
) -> DataFrame:
    """Return one row per template mined from non-blank trace lines, with or without timestamps.

    A position with at least ``min_variants`` distinct tokens is masked, except for tokens that account for at
    least ``min_constant_share`` of its lines. Templates with fewer than ``min_lines`` lines are merged under the
    longest prefix shared by at least ``min_lines`` such lines, if any. ``pool_events`` counts the template's lines
    covered by existing metrics; a frequent template with none is a candidate for a new metric.
    """
    messages = classify_events(parse_trace_lines(lines), rules=()).withColumn(
        "message", coalesce("content", "line_text")
    )
    lines = messages.select(
        "node_id",
        regexp_replace("message", _NUMBER_PATTERN, "0").alias("message"),
        lit(1).alias("lines"),
        col("event_kind").isNotNull().cast("int").alias("pool_events"),
        *(col("event_time").alias(name) for name in ("first_seen", "last_seen")),
    )
    patterns = checkpoint_df(
        lines.groupBy("message", "node_id")
        .agg(*_template_aggregates())
        .groupBy(_normalize_message(col("message")).alias("shape"), "node_id")
        .agg(*_template_aggregates())
        .withColumn("shape_id", unhex(sha2("shape", 256)))
    ).filter(col("shape") != "")

    def mask_variable_token(token: Column, position: Column) -> Column:
        is_variable = array_contains("variable_positions", position)
        return when(
            is_variable, regexp_replace(token, r"\A[^ =]+", WILDCARD)
        ).otherwise(token)

    templates = checkpoint_df(
        patterns.join(
            _find_variable_positions(patterns, min_variants, min_constant_share),
            "shape_id",
            "left",
        )
        .groupBy(
            array_join(transform(_tokenize(), mask_variable_token), "").alias("shape"),
            "node_id",
        )
        .agg(*_template_aggregates())
    )
    return (
        templates.join(_find_common_prefixes(templates, min_lines), "shape", "left")
        .groupBy(coalesce(concat("start", lit(ANY_ENDING)), "shape").alias("template"))
        .agg(*_template_aggregates(), count_distinct("node_id").alias("nodes"))
    )


def _template_aggregates() -> list[Column]:
    aggregates = {
        "lines": F.sum,
        "pool_events": F.sum,
        "first_seen": F.min,
        "last_seen": F.max,
    }
    return [aggregate(name).alias(name) for name, aggregate in aggregates.items()]


def _normalize_message(message: Column) -> Column:
    return trim(
        regexp_replace(
            regexp_replace(message, _PARAMETER_PATTERN, WILDCARD), r"[\s\v]+", " "
        )
    )


def _tokenize() -> Column:
    return split("shape", _TOKEN_BOUNDARY)


def _find_variable_positions(
    patterns: DataFrame, min_variants: int, min_constant_share: float
) -> DataFrame:
    """Return the variable token positions of each pattern, omitting patterns that have none."""
    tokens = patterns.withColumn("tokens", _tokenize()).select(
        "shape_id",
        "lines",
        size("tokens").alias("length"),
        col("tokens")[0].alias("first_token"),
        posexplode("tokens").alias("position", "token"),
    )
    token_counts = tokens.groupBy(*_TOKEN_POSITION_KEY, "token").agg(
        F.sum("lines").alias("word_lines")
    )
    high_cardinality_positions = (
        token_counts.groupBy(*_TOKEN_POSITION_KEY)
        .agg(count("*").alias("variants"), F.sum("word_lines").alias("slot_lines"))
        .filter(col("variants") >= min_variants)
    )
    is_rare = col("word_lines") < min_constant_share * col("slot_lines")
    rare_tokens = skew_join(
        token_counts, high_cardinality_positions, _TOKEN_POSITION_KEY
    ).filter(is_rare)
    variable_tokens = tokens.join(
        rare_tokens, [*_TOKEN_POSITION_KEY, "token"], "left_semi"
    )
    return variable_tokens.groupBy("shape_id").agg(
        collect_set("position").alias("variable_positions")
    )


def _find_common_prefixes(templates: DataFrame, min_lines: int) -> DataFrame:
    """Find each rare template's longest prefix (``start``) shared by at least ``min_lines`` rare lines, if any."""
    rare = (
        templates.groupBy("shape")
        .agg(F.sum("lines").alias("lines"))
        .filter(col("lines") < min_lines)
    )
    tokens = col("tokens")
    prefixes = transform(
        tokens, lambda _, index: array_join(F.slice(tokens, 1, index + 1), "")
    )
    exploded = rare.withColumn(
        "tokens", F.slice(_tokenize(), 1, _MAX_PREFIX_TOKENS)
    ).withColumn("start", explode(prefixes))
    frequent = (
        exploded.groupBy("start")
        .agg(F.sum("lines").alias("shared"))
        .filter(col("shared") >= min_lines)
    )
    return (
        skew_join(exploded, frequent, "start")
        .groupBy("shape")
        .agg(F.max("start").alias("start"))
    )
