import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from nodelens.llm.ordinal import fit_cumulative_link
from nodelens.llm.queries import read_corpus_table, toxicity_grades
from nodelens.llm.toxicity import (
    SeverityModel,
    drop_toxic,
    fit_severity,
    grade_from_flags,
    with_severity,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "grade": pa.int64()})
# Placeholder words representing insults of increasing severity.
INSULTS_BY_GRADE = {
    0: [""],
    1: ["drat", "darn"],
    2: ["blasted", "wretched"],
    5: ["grognak", "zorblat"],
}
MODEL = SeverityModel({"drat": 3.0, "zorbl-": 8.0}, (0, 1, 2), (2.0, 6.0))


def sigmoid(value):
    return 1 / (1 + math.exp(-value))


def test_cumulative_link_fit_recovers_true_parameters():
    rng = np.random.default_rng(0)
    weights = np.array([0, 0.7, 1.5, 3, 0])
    thresholds = np.array([0.5, 1.5, 3.5])
    has_feature = rng.random((30_000, len(weights))) < 0.25
    levels = np.searchsorted(
        thresholds, has_feature @ weights + rng.logistic(size=len(has_feature))
    )
    fitted_params = fit_cumulative_link(
        *np.nonzero(has_feature), levels, len(weights), penalty=0.3
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.1
    )


def test_predicts_grades_for_held_out_texts(spark):
    rng = random.Random(0)
    grades = rng.choices(list(INSULTS_BY_GRADE), [6, 2, 1, 1], k=700)
    texts = [
        f"{generate_text(n, 30)} {rng.choice(INSULTS_BY_GRADE[grade]).upper()}!"
        for n, grade in enumerate(grades)
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*texts, texts[0]], [*range(700), 0])
    )
    labels_df = create_df(
        spark,
        [*enumerate(grades[:600]), (0, grades[0]), (None, 5), (650, None), (9999, 5)],
        LABEL_SCHEMA,
    )
    predictions_df = with_severity(
        docs_df.filter("doc_id >= 600"),
        fit_severity(docs_df, labels_df, max_labelled=500),
    )
    for doc_id, grade, severity, toxic in collect_rows(
        predictions_df, "doc_id", "grade", "expected_severity", "toxic"
    ):
        assert (grade, toxic) == (grades[doc_id], grades[doc_id] >= 2) and abs(
            severity - grade
        ) < 0.2


def test_held_out_accuracy_on_labelled_corpus(spark):
    corpus_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs_df, labels_df = (
        read_corpus_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    labels_df = labels_df.select(
        "doc_id", grade_from_flags(col("toxic"), col("quality")).alias("grade")
    )
    model = fit_severity(docs_df, labels_df.filter("doc_id % 5 > 0"))
    held_out_df = docs_df.join(
        labels_df.filter("doc_id % 5 = 0").selectExpr("doc_id", "grade = 2 AS truth"),
        "doc_id",
    )
    y_true, y_pred = np.array(
        collect_rows(with_severity(held_out_df, model), "truth", "toxic")
    ).T
    assert y_pred[y_true].mean() >= 0.8 and y_pred[~y_true].mean() <= 0.01


def test_scores_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Drat, drat",
        "Drat, drat",
        generate_text(0, 90_000) + " zorblatish",
    ]
    scores = [0] * len(EDGE_CASE_TEXTS) + [3, 3, 8]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, [None] * len(texts))
    )
    expected = [
        (sigmoid(s - 2) + sigmoid(s - 6), (s > 2) + (s > 6), sigmoid(s - 6), s == 8)
        for s in scores
    ]
    actual = collect_rows(
        with_severity(docs_df, MODEL),
        "expected_severity",
        "grade",
        "toxic_probability",
        "toxic",
    )
    assert_same_rows(actual, expected)
    assert collect_rows(drop_toxic(docs_df, MODEL)) == collect_rows(
        docs_df.filter("NOT (n_chars > 90000) <=> true")
    )


@pytest.mark.parametrize(
    "labels, grade", [([], 0), ([(0, 2), (1, 2)], 2), ([(0, 0), (1, 0), (2, 1)], 0)]
)
def test_uninformative_labels_produce_constant_model(spark, labels, grade):
    docs_df = create_documents_df(spark, [None, "", "a"])
    model = fit_severity(docs_df, create_df(spark, labels, LABEL_SCHEMA))
    assert (
        collect_rows(with_severity(docs_df, model), "grade", "toxic")
        == [(grade, grade == 2)] * 3
    )
    assert collect_rows(with_severity(create_documents_df(spark, []), model)) == []


def test_query_grades_every_document(spark, data_dir):
    predictions = dict(
        collect_rows(toxicity_grades(spark, data_dir), "doc_id", "toxic")
    )
    assert len(predictions) == len(read_table_rows(data_dir, "documents"))
    assert (
        np.mean(
            [
                predictions[label["doc_id"]] == label["toxic"]
                for label in read_table_rows(data_dir, "labels")
            ]
        )
        >= 0.97
    )
