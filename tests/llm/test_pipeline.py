from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from nodelens.llm.queries import read_corpus_table
from nodelens.storage import stored
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.llm.test_packing import reference_chunks, validated_sequence_lengths
from tests.llm.test_secret_scan import reference_base_spans
from tests.llm.test_simhash_dedup import reference_duplicate_groups


def test_each_stage_processes_full_output_of_previous_stage(spark, data_dir):
    edge_cases_df = create_documents_df(
        spark, [*EDGE_CASE_TEXTS, generate_text(0, 20_000)], range(-20, -9), [None] * 11
    )
    docs_df = with_conflicting_columns(
        read_corpus_table(spark, data_dir, "documents")
        .union(edge_cases_df)
        .union(edge_cases_df)
    )
    *document_stages, (_, pack) = corpus_pipeline.STAGES
    expected_dtypes = docs_df.dtypes
    stage_outputs = []
    for name, stage in document_stages:
        docs_df = stored(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == expected_dtypes
        stage_outputs.append(collect_rows(docs_df, "doc_id", "text", "n_chars"))
    filtered, deduplicated, masked, mixed = stage_outputs

    filtered_ids, filtered_texts, _ = zip(*filtered)
    outcomes = Counter(
        (label["toxic"], label["doc_id"] in filtered_ids)
        for label in read_table_rows(data_dir, "labels")
    )
    assert (
        outcomes[1, True] <= 0.15 * outcomes[1, False]
        and outcomes[0, False] <= 0.01 * outcomes[0, True]
    )
    assert [row[0] for row in deduplicated] == sorted(
        {
            group_id
            for *_, group_id in reference_duplicate_groups(filtered_ids, filtered_texts)
        }
    )
    for before, after in zip(deduplicated, masked, strict=True):
        assert (before != after) == bool(reference_base_spans(before[1] or ""))
        assert not reference_base_spans(after[1] or "") and (after[2] or 0) == len(
            after[1] or ""
        )
    assert set(mixed) < set(masked) and len(set(mixed)) < len(mixed)

    packed_df = stored(pack(spark, docs_df, data_dir), "placed")
    expected_chunks = [
        chunk
        for doc_id, text, _ in mixed
        for chunk in reference_chunks(doc_id, text, 2048)
    ]
    assert_same_rows(
        collect_rows(packed_df, "doc_id", "start", "length", "doc_tokens", "ids"),
        expected_chunks,
    )
    assert validated_sequence_lengths(packed_df, 2048)


def test_empty_corpus_returns_no_chunks(spark, data_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{data_dir}/{name}").empty_table(), tmp_path / name
        )
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
