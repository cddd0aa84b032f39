"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but the
last preserve the ``documents`` schema. Stage outputs are written to shared storage, so losing an
executor only requires recomputing part of the current stage.

Null text is treated as empty, and a null source as a separate source. Text is never truncated, extra
columns pass through regardless of name, and empty input produces empty output. The second stage
removes duplicate rows; every other stage treats them as independent rows.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from nodelens.llm.mixing import mix_sources
from nodelens.llm.packing import assemble_sequences
from nodelens.llm.queries import (
    END_ID,
    MIXTURE,
    SECRET_SCAN,
    packed_pieces,
    read_corpus_table,
    severity_model,
)
from nodelens.llm.simhash_dedup import drop_near_duplicates
from nodelens.llm.toxicity import drop_toxic
from nodelens.session import build_session
from nodelens.storage import stored


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter out toxic documents using a severity model trained on the labels in ``data_dir``."""
    return drop_toxic(docs, severity_model(spark, data_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate cluster. Documents with no words form one cluster."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials and recompute ``n_chars``. No documents are dropped, and null text stays null."""
    return SECRET_SCAN.masked(docs).withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target proportion. Upsampled copies keep their ``doc_id``."""
    nested_docs = docs.select(
        "doc_id", "source", "n_chars", struct("*").alias("document")
    )
    return mix_sources(nested_docs, MIXTURE).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign a sequence position to each chunk of every row, including duplicates. ``ids`` holds its token IDs."""
    return packed_pieces(docs, with_ids=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs


def main() -> None:
    """Write the training sequences of a corpus, padded with the end id."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new Parquet folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data_dir), END_ID).write.parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
