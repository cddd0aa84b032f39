"""Corpus operators with their production parameters, each run on a full table at ``<data_dir>/<name>.parquet``.

==============  ======================================
``documents``   doc_id, text, lang, source, n_chars
``labels``      doc_id, quality, toxic (both 0 or 1)
``embeddings``  vec_id, embedding
``pages``       page_id, url, html
==============  ======================================
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    regexp_extract,
    sha2,
    size,
    transform,
)

from nodelens.llm.embedding_dedup import find_near_duplicate_vectors
from nodelens.llm.fingerprints import as_hex
from nodelens.llm.host_reputation import classify_urls
from nodelens.llm.mixing import Mixture, mix_sources
from nodelens.llm.packing import tokenize_and_chunk, pack_chunks
from nodelens.llm.secret_scan import BASE_KINDS, EXAMPLE, LIVE, SecretScan
from nodelens.llm.simhash_dedup import find_near_duplicate_groups
from nodelens.llm.token_counts import with_token_counts
from nodelens.llm.tokenization import Vocabulary
from nodelens.llm.toxicity import (
    SeverityModel,
    fit_severity,
    grade_from_flags,
    with_severity,
)
from nodelens.llm.urls import ALLOW, BLOCK, UrlRule, extract_path

# Weight each source by the square root of its size so that large sources do not dominate.
MIXTURE = Mixture(other_weight=1.0, size_exponent=0.5)
# Treat each source as an owner with one repository per language.
SECRET_SCAN = SecretScan(owner_column="source", repository_column="lang")
COUNTING_TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
PACKING_TOKENIZER, END_ID = "byte_bpe_50k.json", 1
PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def severity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Fit a severity model on the labelled documents."""
    labels = read_corpus_table(spark, data_dir, "labels")
    graded_labels = labels.withColumn(
        "grade", grade_from_flags(col("toxic"), col("quality"))
    )
    return fit_severity(read_corpus_table(spark, data_dir, "documents"), graded_labels)


def packed_pieces(docs: DataFrame, *, with_ids: bool) -> DataFrame:
    """Return document chunks with their sequence positions, token id checksums and, optionally, token ``ids``."""

    def add_checksum(chunks: DataFrame) -> DataFrame:
        with_checksum = chunks.withColumn("ids_crc32", crc32("ids"))
        return with_checksum if with_ids else with_checksum.drop("ids")

    packed_chunks = pack_chunks(
        tokenize_and_chunk(docs, Vocabulary.load(PACKING_TOKENIZER), END_ID),
        carried=add_checksum,
    )
    return packed_chunks.select(*PIECE_COLUMNS, *(["ids"] if with_ids else []))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch of documents, resampled to the target source proportions."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents"), MIXTURE)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links (cosine similarity >= 0.95), group and keep flag."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity (0 = clean, 1 = junk, 2 = toxic) and whether it is rejected."""
    graded_docs = with_severity(
        read_corpus_table(spark, data_dir, "documents"), severity_model(spark, data_dir)
    )
    return graded_docs.select(
        "doc_id", "toxic", "expected_severity", "toxic_probability", "grade"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    token_counts = with_token_counts(
        read_corpus_table(spark, data_dir, "documents"),
        Vocabulary.load(COUNTING_TOKENIZER),
    )
    return token_counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the URL rules, falling back to host reputation.

    The last segment of a page's URL path is its document id. A page counts as bad if that document is
    labelled toxic or low quality.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = regexp_extract(
        extract_path(col("url")), r"/(\d+)(?:/|\.\w+)?\z", 1
    ).try_cast("long")
    labelled_pages = pages.withColumn("doc_id", doc_id).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    outcomes = labelled_pages.select(
        pages["url"], ((col("toxic") == 1) | (col("quality") == 0)).alias("bad")
    )
    return classify_urls(pages, outcomes, URL_RULES).drop("url")


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's position in the training sequences, with a checksum instead of its token ids."""
    return packed_pieces(
        read_corpus_table(spark, data_dir, "documents"), with_ids=False
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, span counts and a hash of the base-pattern spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(field: str, value: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span[field] == value))
            .cast("long")
            .alias(f"n_{value}")
        )

    return SECRET_SCAN.spans(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans("kind", kind) for kind in BASE_KINDS),
        sha2(
            format_spans(F.filter("spans", lambda span: span.kind != LIVE)), 256
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans("kind", LIVE),
        count_spans("verdict", EXAMPLE),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its near-duplicate group (Hamming distance <= 4)."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", as_hex("fingerprint"))
