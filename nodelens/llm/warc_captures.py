"""Assemble WARC records into one nested row per capture.

A capture's records may be spread across files in any order. They are joined on record ids only.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    min_by,
    regexp_extract_all,
    struct,
    when,
)

from nodelens.operators.keyed import skew_join
from nodelens.storage import stored

RESPONSE_TYPES = ("response", "revisit", "resource")
COMPANION_TYPES = ("request", "metadata")


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture, with ``capture_id``, ``response``, ``request``, ``metadata`` and ``n_records``.

    ``records`` must have ``record_id``, ``record_type`` and ``concurrent_to``. The three structs contain every
    input column, so drop the payload first if it is not needed; otherwise it is shuffled once. A struct is null
    if its record is missing. If a capture has several request or metadata records, the one with the minimum id
    is nested; ``match_companions_to_captures`` lists them all. ``n_records`` counts all of them, including
    duplicates. Records with no id or of other types, such as warcinfo, are excluded. Empty input produces
    empty output.
    """
    records = stored(records.filter(col("record_id").isNotNull()), "warc-records")
    nested = records.select("record_id", "record_type", struct("*").alias("record"))
    is_response = col("record_type").isin(*RESPONSE_TYPES)
    companions = nested.filter(col("record_type").isin(*COMPANION_TYPES))
    capture_records = companions.join(
        match_companions_to_captures(records), ["record_id", "record_type"]
    ).unionByName(nested.filter(is_response).withColumn("capture_id", col("record_id")))
    type_filters = {
        "response": is_response,
        **{name: col("record_type") == name for name in COMPANION_TYPES},
    }
    return capture_records.groupBy("capture_id").agg(
        *(
            min_by("record", when(has_type, col("record_id"))).alias(name)
            for name, has_type in type_filters.items()
        ),
        count("*").alias("n_records"),
    )


def match_companions_to_captures(records: DataFrame) -> DataFrame:
    """Return the ``record_id``, ``record_type`` and ``capture_id`` of every request and metadata record.

    ``capture_id`` is the id of the concurrent response, whichever of the two records declares ``concurrent_to``.
    A metadata record may also reference only the request. If several captures match, the minimum id is used.
    An unmatched record becomes its own capture.
    """
    reference_ids = array_compact(
        array_prepend(coalesce("concurrent_to", array()), col("record_id"))
    )
    references = records.select(
        "record_id", "record_type", explode(reference_ids).alias("name")
    )
    capture_lookup = references.filter(col("record_type").isin(*RESPONSE_TYPES)).select(
        "name", "record_id"
    )
    requests = _assign_capture_ids(
        references.filter(col("record_type") == "request"), capture_lookup
    )
    capture_lookup = capture_lookup.union(requests.select("record_id", "capture_id"))
    return requests.union(
        _assign_capture_ids(
            references.filter(col("record_type") == "metadata"), capture_lookup
        )
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add or replace ``original``: the capture that holds a revisit's payload, or null if there is none."""
    captures = stored(captures.drop("original"), "warc-captures")
    is_revisit = col("response.record_type").eqNullSafe("revisit")
    originals = captures.select(struct("*").alias("original"))
    revisits = captures.filter(is_revisit).join(
        originals, col("response.refers_to") == col("original.capture_id"), "left"
    )
    return revisits.unionByName(captures.filter(~is_revisit), allowMissingColumns=True)


def extract_header_field(headers: Column, name: str) -> Column:
    """Extract the first value of field ``name`` (case-insensitive) from HTTP headers or metadata; null if absent."""
    return get(
        regexp_extract_all(
            headers, lit(rf"(?i)(?:\A|\n){re.escape(name)}:[ \t]*([^\r\n]*)")
        ),
        0,
    )


def _assign_capture_ids(references: DataFrame, capture_lookup: DataFrame) -> DataFrame:
    """Assign each record the minimum capture id matching any of its references, falling back to its own id."""
    captures = (
        capture_lookup.toDF("name", "capture_id")
        .groupBy("name")
        .agg(F.min("capture_id").alias("capture_id"))
    )
    matched = skew_join(references, captures, "name", "left").groupBy(
        "record_id", "record_type"
    )
    return matched.agg(
        coalesce(F.min("capture_id"), col("record_id")).alias("capture_id")
    )
