"""Toxicity classification using class-conditional Kneser-Ney models with shared backoff counts.

Most words in a toxic text are non-toxic, so its likelihood is a mixture: each word comes from the
toxic model with a small probability, and from the non-toxic model otherwise. A text's margin is
its toxic minus its non-toxic log-likelihood, per word. Comparing the two models directly on every
word would mostly measure which one had more training text in that language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from ledgergate.llm.arrays import segment_sums
from ledgergate.llm.kneser_ney import JoinedModels, SmoothingConfig
from ledgergate.llm.tasks import make_text_udf
from ledgergate.llm.training import VOCABULARY_BYTES, train
from ledgergate.llm.words import LETTERS, Words

THRESHOLD = 0.7
# With a discount near 2, an n-gram must occur in several documents to count toward a class.
SMOOTHING = SmoothingConfig(order=8, discount=1.9, shared_orders=2)
TOXIC_WORD_RATE = 0.001


@dataclass(frozen=True)
class ToxicityModel:
    """The non-toxic and toxic models, with the logistic calibration that maps margins to scores."""

    models: JoinedModels
    intercept: float
    slope: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 2500,
    smoothing: SmoothingConfig = SMOOTHING,
) -> ToxicityModel | None:
    """Train on up to ``max_examples`` documents per class (``labels.toxic`` of 0 or 1).

    Other label values are ignored. See ``train`` for limits and the handling of null and duplicate
    rows. Returns ``None`` unless both classes have an example.
    """
    binary_labels = labels.selectExpr("doc_id", "int(toxic) AS label").filter(
        "label IN (0, 1)"
    )
    result = train(docs, binary_labels, smoothing, _compute_margins, max_examples)
    if result is None or len(result.labels) < 2:
        return None
    coefficients = _fit_logistic(
        _scale_margins(result.measures[:, 0]), result.classes, result.weights
    )
    return ToxicityModel(result.models, *coefficients)


def toxicity_score(text: Column | str, model: ToxicityModel | None) -> Column:
    """Return the probability that ``text`` is toxic, or 0 if ``model`` is ``None``.

    Text that is null or has no words gets a margin of 0, meaning no evidence for either class.
    """
    if model is None:
        return lit(0.0)

    def predict_toxicity(texts: pa.Array) -> dict:
        scaled_margins = _scale_margins(_compute_margins(model.models, texts)[:, 0])
        return {"score": _sigmoid(model.intercept + model.slope * scaled_margins)}

    return make_text_udf(predict_toxicity, "score double", VOCABULARY_BYTES)(text)[
        "score"
    ]


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Return ``doc_id`` and ``score`` per row. Rows are scored independently, regardless of ID."""
    return docs.select("doc_id", toxicity_score("text", model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel | None, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows of ``docs`` that score below ``threshold``, preserving all columns."""
    return docs.filter(toxicity_score("text", model) < threshold)


def _compute_margins(models: JoinedModels, texts: pa.Array) -> np.ndarray:
    """Return the margin of each text as a column vector."""
    words = Words(texts, LETTERS)
    vocabulary, word_ids = words.vocabulary()
    log_probs, _ = models.word_logs(vocabulary)
    non_toxic = log_probs[:, 0]
    toxic = log_probs[:, -1]
    mixture = np.logaddexp(
        np.log1p(-TOXIC_WORD_RATE) + non_toxic, np.log(TOXIC_WORD_RATE) + toxic
    )
    return (
        segment_sums((mixture - non_toxic)[word_ids], words.offsets)
        / np.maximum(words.counts, 1)
    )[:, None]


def _scale_margins(margins: np.ndarray) -> np.ndarray:
    """Apply arcsinh scaling: positive margins span orders of magnitude, negative ones stay near 0."""
    return np.arcsinh(margins / TOXIC_WORD_RATE)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_logistic(
    values: np.ndarray, classes: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit the intercept and slope by Newton's method, using Platt's smoothed targets in (0, 1)."""
    n_non_toxic, n_toxic = np.bincount(classes)
    targets = np.where(classes, (n_toxic + 1) / (n_toxic + 2), 1 / (n_non_toxic + 2))
    features = np.stack([np.ones(len(values)), values])
    coefficients = np.zeros(2)
    for _ in range(50):
        scores = _sigmoid(coefficients @ features)
        hessian = (
            features * weights * scores * (1 - scores)
        ) @ features.T + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, features @ (weights * (targets - scores))
        )
    return coefficients
