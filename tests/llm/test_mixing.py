import math
from collections import Counter
from itertools import count, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from nodelens.llm.mixing import (
    Mixture,
    mix_sources,
    poisson_quantile,
    compute_repetition_rates,
)
from nodelens.llm.queries import source_mixture
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    read_table_rows,
    with_conflicting_columns,
)


def reference_poisson_quantile(probability, mean):
    cdf = 0
    for k in count():
        cdf += math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) if mean else 1
        if cdf >= probability:
            return k


@pytest.fixture
def lopsided(spark):
    """Return a skewed corpus with a large source, a small source of longer documents, and a tiny source."""
    source_expr = "CASE WHEN id < 4 THEN 'tiny' WHEN id % 5 = 0 THEN 'small' ELSE 'large' END AS source"
    return spark.range(20_000).selectExpr(
        "id AS doc_id", source_expr, "if(id % 5 = 0, 200, 100) AS n_chars"
    )


def test_poisson_quantile_matches_reference(spark):
    cases = list(
        product(
            [1e-12, 0.01, 0.3, 0.5, 0.9, 1 - 1e-7], [0.0, 1e-9, 0.2, 1.0, 7.5, 2000.0]
        )
    )
    df = create_df(
        spark, cases, pa.schema({"probability": pa.float64(), "mean": pa.float64()})
    )
    actual = collect_rows(df, "*", poisson_quantile(col("probability"), col("mean")))
    assert_same_rows(
        actual, [(*case, reference_poisson_quantile(*case)) for case in cases]
    )


def test_sources_are_sampled_by_weight_in_random_order(lopsided):
    weights = {"large": 0.3, "small": 0.5, "tiny": 0.2}
    mixed_pdf = mix_sources(lopsided, Mixture(weights, epochs=2)).toPandas()
    assert (
        mixed_pdf.groupby("source").n_chars.sum() / 4_800_000
    ).to_dict() == pytest.approx(weights, rel=0.04)
    copy_numbers = mixed_pdf.groupby(["source", "doc_id"]).copy_no.agg(sorted)
    assert all(numbers == list(range(len(numbers))) for numbers in copy_numbers)
    frequencies = np.bincount(copy_numbers["large"].map(len))[1:4] / 15_997
    assert frequencies == pytest.approx(
        [math.exp(-0.9) * 0.9**n / math.factorial(n) for n in (1, 2, 3)], abs=0.015
    )
    assert (
        abs(np.corrcoef(mixed_pdf.index, mixed_pdf.doc_id)[0, 1]) < 0.03
        and abs(mixed_pdf.doc_id.autocorr()) < 0.03
    )


def test_output_depends_on_seed_but_not_partitioning(lopsided):
    mixture = Mixture({"small": 1}, epochs=0.1)
    baseline, repartitioned, reseeded = (
        collect_rows(mix_sources(docs_df, mixture, seed))
        for docs_df, seed in (
            (lopsided, 1),
            (lopsided.repartition(5), 1),
            (lopsided, 2),
        )
    )
    assert baseline == repartitioned != reseeded and {row[1] for row in baseline} == {
        "small"
    }


def test_mixing_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "same", "same", "x" * 500_000]
    sources = [None, "empty", *["web"] * (len(texts) - 2)]
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, texts, [None, *range(len(EDGE_CASE_TEXTS) - 1), 50, 50, 51], sources
        )
    )
    mixture = Mixture(other_weight=1, size_exponent=1, epochs=20)
    assert_same_rows(
        collect_rows(compute_repetition_rates(docs_df, mixture), "source", "rate"),
        [(s, 20.0) for s in set(sources)],
    )
    mixed_df = mix_sources(docs_df.withColumn("copy_no", lit("old")), mixture)
    assert mixed_df.columns == [
        *docs_df.columns,
        "copy_no",
        "repetition_rate",
        "shuffle_key",
    ]
    copy_counts = Counter(collect_rows(mixed_df, *docs_df.columns))
    assert set(copy_counts) == set(collect_rows(docs_df)) and all(
        n % 2 == 0 for row, n in copy_counts.items() if row[0] == 50
    )


def test_empty_input_or_zero_weight_returns_no_rows(spark):
    assert (
        collect_rows(
            mix_sources(create_documents_df(spark, []), Mixture(other_weight=1))
        )
        == []
    )
    assert (
        collect_rows(
            mix_sources(create_documents_df(spark, ["a"]), Mixture({"absent": 1}))
        )
        == []
    )
    with pytest.raises(ValueError):
        Mixture({"web": -1})


def test_query_preserves_documents_with_one_hash_exchange_and_no_python_udfs(
    spark, data_dir
):
    mixed_df = source_mixture(spark, data_dir)
    docs = read_table_rows(data_dir, "documents")
    rows = collect_rows(mixed_df, *docs[0])
    assert set(rows) <= {tuple(doc.values()) for doc in docs} and len(
        rows
    ) == pytest.approx(len(docs), rel=0.1)
    plan = get_physical_plan(mixed_df, "simple")
    assert plan.count("Exchange hashpartitioning") == 1 and "Python" not in plan
