"""Text severity grading using cumulative-link ordinal regression on word and stem features."""

import math
import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    lit,
    row_number,
    sqrt,
    when,
    xxhash64,
)

from nodelens.llm.ordinal import fit_cumulative_link
from nodelens.llm.workers import make_arrow_udf, decode_utf8, chunk_text, encode_utf8
from nodelens.operators.keyed import first_per_key
from nodelens.storage import stored

# Default severity scale: suitable for training, low quality but harmless, abusive.
CLEAN, JUNK, TOXIC = 0, 1, 2
# Assumes that keeping a toxic document costs four times as much as dropping a clean one.
REJECT_PROBABILITY = 0.2

STEM_LENGTH = 5

_WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class SeverityModel:
    """``P(grade > grades[k]) = sigmoid(score - thresholds[k])``, where score is the sum of a text's term weights."""

    weights: dict[str, float]
    grades: tuple[int, ...]
    thresholds: tuple[float, ...]

    def score(self, text: Column | str) -> Column:
        """Score the full text. Null and empty texts score 0."""
        weights = self.weights

        def score_texts(texts: pa.Array) -> pa.Array:
            vocab = frozenset(weights)
            return pa.array(
                [
                    math.fsum(map(weights.get, extract_terms(t) & vocab))
                    for t in decode_utf8(texts)
                ],
                pa.float64(),
            )

        return make_arrow_udf(score_texts, "double")(encode_utf8(text))

    def probability_from(self, grade: int, score: Column) -> Column:
        """Return the probability that the grade is at least ``grade``."""
        num_lower_grades = sum(model_grade < grade for model_grade in self.grades)
        threshold = (-math.inf, *self.thresholds, math.inf)[num_lower_grades]
        return 1 / (1 + exp(threshold - score))

    def expected_grade(self, score: Column) -> Column:
        """Return the mean of the predicted grade distribution."""
        increments = (
            (high - low) * self.probability_from(high, score)
            for low, high in pairwise(self.grades)
        )
        return sum(increments, lit(float(self.grades[0])))

    def median_grade(self, score: Column) -> Column:
        """Return the predicted median: the highest grade ``g`` with ``P(grade >= g) > 0.5``."""
        steps = zip(pairwise(self.grades), self.thresholds)
        return sum(
            (
                (high - low) * (score > cutoff).cast("int")
                for (low, high), cutoff in steps
            ),
            lit(self.grades[0]),
        )


def extract_terms(text: str) -> set[str]:
    """Return a text's distinct lowercased words, plus the stems of long words, marked with a trailing hyphen."""
    words = set()
    for chunk in chunk_text(text):
        words.update(_WORD.findall(chunk.lower()))
    return words.union(
        [word[:STEM_LENGTH] + "-" for word in words if len(word) > STEM_LENGTH]
    )


def grade_from_flags(toxic: Column, quality: Column) -> Column:
    """Map two 0/1 labels to the default scale. Returns null if ``toxic`` is null; null quality counts as good."""
    return when(toxic == 1, TOXIC).when(
        toxic == 0, when(quality == 0, JUNK).otherwise(CLEAN)
    )


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_labelled: int = 40_000,
    max_terms: int = 20_000,
    max_entries: int = 4_000_000,
    penalty: float = 0.3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SeverityModel:
    """Fit a severity model to ``docs`` using ``labels``, which holds the id column and an integer ``grade``.

    The training sample is the ``max_labelled`` labels with the lowest id hashes. Spark counts their terms and
    selects those most associated with high grades, up to ``max_terms`` terms and ``max_entries`` occurrences.
    Only that sparse matrix is collected to the driver for fitting, where ``penalty`` shrinks most weights to 0.

    Labels with a null id or grade, or with no matching document, are ignored. Duplicate ids count once, using
    the maximum grade and minimum text. If the sample has only one grade, the model always predicts it; if the
    sample is empty, it predicts grade 0.
    """
    sample = stored(
        _sample_labelled_terms(docs, labels, max_labelled, id_column, text_column),
        "labelled-terms",
    )
    sample_labels = sample.select("row_key", "grade").toArrow().sort_by("row_key")
    row_grades = sample_labels["grade"].to_numpy()
    grades, levels = np.unique(row_grades, return_inverse=True)
    if len(grades) < 2:
        return SeverityModel({}, tuple(grades.tolist()) or (CLEAN,), ())

    occurrences = sample.select("row_key", "grade", explode("terms").alias("term"))
    features = _select_features(occurrences, row_grades, max_terms, max_entries)
    terms = (
        features.select("feature", "term")
        .toArrow()
        .sort_by("feature")["term"]
        .to_pylist()
    )
    matrix = (
        occurrences.join(broadcast(features), "term")
        .select("row_key", "feature")
        .toArrow()
        .sort_by("row_key")
    )
    row_indices = np.searchsorted(
        sample_labels["row_key"].to_numpy(), matrix["row_key"].to_numpy()
    )
    weights, thresholds = fit_cumulative_link(
        row_indices, matrix["feature"].to_numpy(), levels, len(terms), penalty
    )
    nonzero_weights = {
        term: weight for term, weight in zip(terms, weights.tolist()) if weight
    }
    return SeverityModel(
        nonzero_weights, tuple(grades.tolist()), tuple(thresholds.tolist())
    )


def with_severity(
    docs: DataFrame,
    model: SeverityModel,
    toxic_grade: int = TOXIC,
    reject_probability: float = REJECT_PROBABILITY,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add or replace ``expected_severity``, ``grade``, ``toxic_probability`` and ``toxic``, without a shuffle.

    A text is toxic if ``P(grade >= toxic_grade)`` is at least ``reject_probability``. Each row is scored
    independently, including duplicates, and texts are never truncated. Null texts are treated as empty and get
    the minimum possible score. Other columns are preserved, and empty input produces empty output.
    """
    score = model.score(text_column)
    probability = model.probability_from(toxic_grade, score)
    return docs.withColumns(
        {
            "expected_severity": model.expected_grade(score),
            "grade": model.median_grade(score),
            "toxic_probability": probability,
            "toxic": probability >= reject_probability,
        }
    )


def drop_toxic(
    docs: DataFrame,
    model: SeverityModel,
    toxic_grade: int = TOXIC,
    reject_probability: float = REJECT_PROBABILITY,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that ``with_severity`` would flag as toxic, leaving the rest unchanged."""
    return docs.filter(
        model.probability_from(toxic_grade, model.score(text_column))
        < reject_probability
    )


def _sample_labelled_terms(
    docs: DataFrame, labels: DataFrame, limit: int, id_column: str, text_column: str
) -> DataFrame:
    def extract_batch_terms(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array([list(extract_terms(text))], pa.list_(pa.string()))
                for text in decode_utf8(texts)
            ]
        )

    valid_labels = labels.select(
        col(id_column).alias("id"), col("grade").cast("int")
    ).dropna()
    deduped_labels = (
        valid_labels.groupBy("id")
        .agg(F.max("grade").alias("grade"))
        .withColumn("row_key", xxhash64("id"))
    )
    texts = docs.select(
        col(id_column).alias("id"), encode_utf8(text_column).alias("text")
    )
    sample = first_per_key(
        texts.join(broadcast(deduped_labels.orderBy("row_key").limit(limit)), "id"),
        ["row_key"],
        ["text"],
    )
    return sample.select(
        "row_key",
        "grade",
        make_arrow_udf(extract_batch_terms, "array<string>")("text").alias("terms"),
    )


def _select_features(
    occurrences: DataFrame, grades: np.ndarray, max_terms: int, max_entries: int
) -> DataFrame:
    """Select the terms associated with high grades and assign each a zero-based ``feature`` index.

    A term's association is the z-score of the proportion of its documents at or above a grade, relative to the
    overall rate, maximized over grades. The cutoff rises with the sample size, because in a larger sample more
    terms reach a given z-score by chance.
    """

    def compute_z_score(grade: int) -> Column:
        rate = float(np.mean(grades >= grade))
        doc_count = count("*")
        return (count_if(col("grade") >= grade) - rate * doc_count) / sqrt(
            rate * (1 - rate) * doc_count
        )

    association = array_max(
        array(*map(compute_z_score, np.unique(grades)[1:].tolist()))
    )
    scored = occurrences.groupBy("term").agg(
        count("*").alias("documents"), association.alias("association")
    )
    sort_keys = (desc("association"), "term")
    significant = scored.filter(
        (col("documents") > 1)
        & (col("association") >= math.sqrt(2 * math.log(len(grades))))
    )
    window = Window.orderBy(*sort_keys)
    ranked = (
        significant.orderBy(*sort_keys)
        .limit(max_terms)
        .withColumns(
            {
                "feature": row_number().over(window) - 1,
                "entries": F.sum("documents").over(window),
            }
        )
    )
    return stored(
        ranked.filter(col("entries") <= max_entries).select("term", "feature"),
        "telling-terms",
    )
