"""Language identification by the lowest cross-entropy among per-language character models."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgergate.llm.arrays import segment_sums
from ledgergate.llm.kneser_ney import JoinedModels, SmoothingConfig
from ledgergate.llm.tasks import make_text_udf
from ledgergate.llm.training import VOCABULARY_BYTES, train
from ledgergate.llm.words import LETTERS, Words

UNDETERMINED = "und"
SMOOTHING = SmoothingConfig(order=5, discount=0.75)
# Length in characters at which sampling noise affects cross-entropy as much as topic and style.
NOISY_LENGTH = 100


@dataclass(frozen=True)
class LanguageModel:
    """Character models for ``languages``, calibrated on held-out examples.

    ``sharpness`` is the inverse temperature that converts cross-entropy differences to
    probabilities. A text is out-of-distribution for a language if its length-adjusted excess over
    the language's ``usual_bits`` per character is greater than ``max_excess``.
    """

    languages: list[str]
    models: JoinedModels
    sharpness: float
    usual_bits: np.ndarray
    max_excess: float


def fit_languages(
    docs: DataFrame,
    max_examples: int = 1000,
    false_rejection_rate: float = 0.01,
    smoothing: SmoothingConfig = SMOOTHING,
) -> LanguageModel | None:
    """Fit a model for each non-null ``lang`` in ``docs`` on up to ``max_examples`` documents each.

    The threshold is calibrated to reject the fraction ``false_rejection_rate`` of texts in a known
    language. See ``train`` for limits and edge cases. Returns ``None`` if there are no examples.
    """
    labels = docs.selectExpr("doc_id", "lang AS label")
    training = train(docs, labels, smoothing, _cross_entropies, max_examples)
    if training is None:
        return None
    classes = training.classes
    lengths = training.measures[:, 0]
    bits = training.measures[:, 1:]
    label_bits = bits[np.arange(len(bits)), classes]
    median_bits = np.array(
        [np.median(label_bits[classes == i]) for i in range(bits.shape[1])]
    )
    excess = _scale_excess_entropy(label_bits - median_bits[classes], lengths)

    def log_loss(inverse_temperature: float) -> float:
        label_probs = _posteriors(bits, lengths, inverse_temperature)[
            np.arange(len(bits)), classes
        ]
        # The penalty keeps the inverse temperature finite when no example is misclassified.
        return inverse_temperature - np.log(label_probs + 1e-6).sum()

    inverse_temperature = min(np.geomspace(0.01, 10, 60), key=log_loss)
    max_excess = np.quantile(excess, 1 - false_rejection_rate)
    return LanguageModel(
        training.labels, training.models, inverse_temperature, median_bits, max_excess
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel | None, min_score: float = 0.5
) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``lang_pred``, ``score`` and ``rejected``.

    ``score`` is the probability of the predicted language among the known ones. A text is rejected
    if it scores below ``min_score`` or is out-of-distribution for that language. Texts that are
    null or have no letters are labelled ``und``, score 0 and are rejected, as are all texts when
    ``model`` is ``None``. Ties go to the first language in sort order. Rows are scored
    independently, regardless of their IDs.
    """

    def predict_batch(texts: pa.Array) -> dict:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        rejected = np.ones(len(texts), bool)
        rows = np.flatnonzero(pc.match_substring_regex(texts, r"\pL").fill_null(False))
        if model is not None:
            metrics = _cross_entropies(model.models, texts)[rows]
            lengths, bits = metrics[:, 0], metrics[:, 1:]
            best_idx = bits.argmin(axis=1)
            predictions[rows] = np.array(model.languages, object)[best_idx]
            scores[rows] = _posteriors(bits, lengths, model.sharpness).max(axis=1)
            excess = _scale_excess_entropy(
                bits.min(axis=1) - model.usual_bits[best_idx], lengths
            )
            rejected[rows] = (excess > model.max_excess) | (scores[rows] < min_score)
        return {"lang_pred": predictions, "score": scores, "rejected": rejected}

    schema = "lang_pred string, score double, rejected boolean"
    prediction_col = make_text_udf(predict_batch, schema, VOCABULARY_BYTES)("text")
    return docs.select("doc_id", prediction_col.alias("found")).select(
        "doc_id", "found.*"
    )


def _cross_entropies(models: JoinedModels, texts: pa.Array) -> np.ndarray:
    """Return one row per text: its character count, then bits per character for each language."""
    words = Words(texts, LETTERS)
    vocabulary, word_ids = words.vocabulary()
    log_probs, lengths = models.word_logs(vocabulary)
    lengths = segment_sums(lengths[word_ids], words.offsets)
    nats = [-segment_sums(column[word_ids], words.offsets) for column in log_probs.T]
    return np.column_stack([lengths, *(nats / (np.log(2) * np.maximum(lengths, 1)))])


def _posteriors(
    bits: np.ndarray, lengths: np.ndarray, inverse_temperature: float
) -> np.ndarray:
    odds = np.exp(
        inverse_temperature
        * np.sqrt(lengths)[:, None]
        * (bits.min(axis=1, keepdims=True) - bits)
    )
    return odds / odds.sum(axis=1, keepdims=True)


def _scale_excess_entropy(excess_bits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return excess_bits / np.sqrt(1 + NOISY_LENGTH / np.maximum(lengths, 1))
