"""Detect credentials and distinguish leaks from examples by how widely they occur in the corpus.

A value shared by many owners and repositories is assumed to come from documentation and is an ``example``.
A rare value that looks randomly generated is ``live``. All others are ``weak``. Counts use only hashes of
the values, and only documents containing a candidate are shuffled.
"""

import hashlib
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from nodelens.llm.secret_patterns import (
    ANY_PATTERN,
    BASE_PATTERNS,
    PATTERNS,
    Pattern,
    looks_generated,
)
from nodelens.llm.workers import make_arrow_udf, decode_utf8, encode_utf8
from nodelens.operators.keyed import skew_join
from nodelens.storage import stored

EXAMPLE, LIVE, WEAK = "example", "live", "weak"
BASE_KINDS = tuple(pattern.kind for pattern in BASE_PATTERNS)
SECRET_MASK = "<SECRET>"
EXAMPLE_MASK = "<EXAMPLE>"

_CANDIDATES_DDL = "array<struct<kind: string, match_start: long, start: long, end: long, value_hash: binary, generated: boolean>>"
_CANDIDATE_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "match_start": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "value_hash": pa.binary(),
        "generated": pa.bool_(),
    }
)


@dataclass(frozen=True)
class SecretScan:
    """Secret scanner for documents grouped by owner and, within each owner, by repository.

    A value is an example if it has at least ``example_owners`` owners and ``example_repositories``
    repositories. Null owners count as one owner, and an owner's null repositories as one repository.
    Texts are scanned in full, and null text is treated as empty. Offsets are zero-based code point indices with
    exclusive ends. Null ids are treated like any other id, and duplicate rows do not affect owner or repository
    counts. Extra columns may have any name. Empty input yields empty output.
    """

    owner_column: str
    repository_column: str
    example_owners: int = 3
    example_repositories: int = 5
    id_column: str = "doc_id"
    text_column: str = "text"

    def findings(self, docs: DataFrame) -> DataFrame:
        """Return one row per candidate in each row of ``docs``, with its owner and repository counts and ``verdict``.

        The columns are ``id, text_hash, kind, start, end, value_hash, owners, repositories, verdict, match_start``.
        ``start`` and ``end`` delimit the value; the full match begins at ``match_start``, e.g. at an assignment's key.
        """
        scanned_docs = docs.select(
            *self._identity(),
            col(self.owner_column).cast("string").alias("owner"),
            col(self.repository_column).cast("string").alias("repository"),
            make_arrow_udf(_find_candidates, _CANDIDATES_DDL)
            .asNondeterministic()(encode_utf8(self.text_column))
            .alias("found"),
        )
        candidates = stored(
            scanned_docs.select("*", inline("found")).drop("found"), "secret-candidates"
        )
        per_owner = (
            candidates.select("value_hash", "owner", "repository")
            .distinct()
            .groupBy("value_hash", "owner")
        )
        value_counts = per_owner.count().groupBy("value_hash")
        value_counts = value_counts.agg(
            count("*").alias("owners"), F.sum("count").alias("repositories")
        )
        is_example = (col("owners") >= self.example_owners) & (
            col("repositories") >= self.example_repositories
        )
        verdict = when(is_example, EXAMPLE).when(col("generated"), LIVE).otherwise(WEAK)
        classified = skew_join(candidates, value_counts, "value_hash").withColumn(
            "verdict", verdict
        )
        return classified.select(
            "id",
            "text_hash",
            "kind",
            "start",
            "end",
            "value_hash",
            "owners",
            "repositories",
            "verdict",
            "match_start",
        )

    def spans(self, docs: DataFrame) -> DataFrame:
        """Return the id and ``spans`` (an array of ``kind, start, end, verdict``) of every row, including duplicates.

        Every base-pattern match yields a full-match span regardless of verdict, so assignment spans include the key.
        Every live value, from any pattern, adds a span of kind ``live`` covering only the value. Spans are
        sorted by start, then by kind: ``BASE_KINDS`` order, followed by ``live``.
        """
        start = when(col("kind") == LIVE, col("start")).otherwise(col("match_start"))
        docs_with_spans = self._joined_with_spans(docs, docs, start)
        return docs_with_spans.select(col("document.id").alias(self.id_column), "spans")

    def masked(self, docs: DataFrame) -> DataFrame:
        """Return all rows with each span's value replaced by ``SECRET_MASK``, or ``EXAMPLE_MASK`` for examples.

        Overlapping values share one mask, which is ``SECRET_MASK`` if any of them is a secret. Texts without
        spans, including nulls, and all other columns are unchanged.
        """
        may_have_candidates = make_arrow_udf(_may_contain_candidates, "boolean")(
            encode_utf8(self.text_column)
        )
        original_text = col("row")[self.text_column]
        masked_text = make_arrow_udf(_mask_texts, "string")(
            encode_utf8(original_text), "spans"
        )
        text = when(size("spans") > 0, masked_text).otherwise(original_text)
        # The shuffle puts filtering and masking in separate stages; otherwise each task needs two Python workers.
        candidate_docs = self._joined_with_spans(
            docs.filter(may_have_candidates).hint("rebalance"), docs, col("start")
        )
        masked_docs = candidate_docs.select(
            col("row").withField(self.text_column, text).alias("row")
        ).select("row.*")
        return docs.filter(~may_have_candidates).union(masked_docs)

    def _identity(self) -> tuple[Column, Column]:
        """Return a composite key of id and text hash, to distinguish texts that share an id."""
        return col(self.id_column).alias("id"), xxhash64(self.text_column).alias(
            "text_hash"
        )

    def _joined_with_spans(
        self, docs: DataFrame, corpus: DataFrame, start: Column
    ) -> DataFrame:
        """Left join each ``document`` key and ``row`` to its ``spans`` from the corpus scan, beginning at ``start``."""
        kind_order = lit([*BASE_KINDS, LIVE])
        kinds = array_intersect(array("kind", "verdict"), kind_order)
        span = struct(
            "start",
            array_position(kind_order, col("kind")).alias("rank"),
            "end",
            "kind",
            "verdict",
        )
        spans_by_doc = (
            self.findings(corpus)
            .withColumn("kind", explode(kinds))
            .withColumn("start", start)
            .groupBy(struct("id", "text_hash").alias("document"))
            .agg(sort_array(collect_set(span)).alias("spans"))
        )
        keyed_docs = docs.select(
            struct("*").alias("row"), struct(*self._identity()).alias("document")
        )
        spans = transform(
            "spans",
            lambda s: struct(
                *(s[n].alias(n) for n in ("kind", "start", "end", "verdict"))
            ),
        )
        joined = skew_join(keyed_docs, spans_by_doc, "document", "left")
        return joined.withColumn("spans", coalesce(spans, array()))


def _may_contain_candidates(texts: pa.Array) -> pa.Array:
    """Prefilter with a single combined regex so that most texts skip the per-pattern scans."""
    return pc.match_substring_regex(texts, ANY_PATTERN)


def _find_candidates(texts: pa.Array) -> pa.Array:
    candidate_texts = decode_utf8(
        pc.if_else(_may_contain_candidates(texts), texts, b"")
    )
    return pa.array(
        [_find_candidates_in_text(text) if text else [] for text in candidate_texts],
        pa.list_(_CANDIDATE_ARROW_TYPE),
    )


def _find_candidates_in_text(text: str) -> list[tuple]:
    return [
        _build_candidate(pattern, text, match_start)
        for pattern in PATTERNS
        for match_start, _ in pattern.spans(text)
    ]


def _build_candidate(pattern: Pattern, text: str, match_start: int) -> tuple:
    start, end = pattern.value_span(text, match_start)
    value = text[start:end]
    return (
        pattern.kind,
        match_start,
        start,
        end,
        hashlib.sha256(value.encode()).digest(),
        looks_generated(value),
    )


def _mask_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        list(map(_mask_text, decode_utf8(texts), spans.to_pylist())), pa.string()
    )


def _mask_text(text: str, spans: list[dict]) -> str:
    parts, position = [], 0
    for span in spans:
        if span["start"] >= position:
            parts += [text[position : span["start"]], EXAMPLE_MASK]
        if span["verdict"] != EXAMPLE:
            parts[-1] = SECRET_MASK
        position = max(position, span["end"])
    return "".join([*parts, text[position:]])
