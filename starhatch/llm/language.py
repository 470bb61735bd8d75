"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. The weights are trained online on a bounded sample,
using follow-the-regularised-leader (FTRL) with an elastic net penalty (McMahan et al., "Ad click prediction: a view
from the trenches", 2013). Part of the sample is held out to calibrate the probabilities by temperature scaling.
"""

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from starhatch.llm.arrays import owners, runs
from starhatch.llm.blocks import (
    CharacterTable,
    flatten_code_points,
    strings,
    iter_text_blocks,
    make_text_udf,
)
from starhatch.operators.frames import with_column_computed_once

UNDETERMINED = "und"
FEATURE_BITS = 18
MAX_NGRAM_LENGTH = 4
MAX_LANGUAGES = 500

_NUM_FEATURES = 1 << FEATURE_BITS
_SPACE = ord(" ")
_COMBINING_MARK_FLAG = 1 << 21
_NGRAM_MULTIPLIER = np.uint32(0x9E3779B1)
_CALIBRATION_SHARE = 5
_EXCERPT_LENGTHS = (20, 80)
_SAMPLE_HASH_RANGE = np.iinfo(np.int64)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most ``rows_per_language`` documents per language are sampled, by hash."""

    rows_per_language: int = 1000
    epochs: int = 2
    learning_rate: float = 1.0
    smoothing: float = 0.05
    l1: float = 0.002
    l2: float = 0.01


class SparseVectors(NamedTuple):
    """Sparse feature vectors in CSR layout, with one non-empty row per text."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray
    has_letter: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by weights of shape (languages, features) to get scores of shape (texts, languages)."""
        starts = self.offsets[:-1]
        return np.stack(
            [
                np.add.reduceat(row.take(self.features) * self.values, starts)
                for row in weights
            ],
            axis=1,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. Its size depends on the number of languages, not on the corpus size."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: Column | str) -> Column:
        """Classify the full text and return a struct of ``lang_pred`` and its probability ``score``.

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
        Ties are broken alphabetically.
        """
        if not self.languages:
            return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
        return make_text_udf(self._predict_blocks, "lang_pred string, score double")(
            text
        )

    def _predict_blocks(self, blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fold_table = CharacterTable(_fold_character)
        labels = pa.array([*self.languages, UNDETERMINED])
        for texts in blocks:
            vectors = tf_idf(ngram_counts(strings(texts), fold_table), self.idf)
            probabilities = _softmax(
                vectors.times(self.weights).astype(np.float64) / self.temperature
            )
            label_indices = np.where(
                vectors.has_letter, probabilities.argmax(axis=1), len(self.languages)
            )
            score = probabilities.max(axis=1) * vectors.has_letter
            yield pa.StructArray.from_arrays(
                [labels.take(label_indices), pa.array(score)], ["lang_pred", "score"]
            )


class FtrlOptimizer:
    """FTRL-Proximal for the softmax loss. A weight stays exactly 0 until its accumulated gradient exceeds ``l1``."""

    def __init__(self, n_languages: int, config: TrainingConfig):
        self._training = config
        self._pull = np.zeros((_NUM_FEATURES, n_languages), np.float32)
        self._squares = np.zeros((_NUM_FEATURES, n_languages), np.float32)

    def weights(self) -> np.ndarray:
        """Return the current weights, of shape (languages, features)."""
        return np.ascontiguousarray(self._leader(self._pull, np.sqrt(self._squares)).T)

    def learn(self, features: np.ndarray, values: np.ndarray, label: int) -> None:
        """Update the FTRL accumulators (``z`` and ``n`` in the paper) with one training example."""
        z = self._pull.take(features, axis=0)
        n = self._squares.take(features, axis=0)
        sqrt_n = np.sqrt(n)
        weights = self._leader(z, sqrt_n)
        error = _softmax(values @ weights)
        error[label] -= 1
        gradient = np.outer(values, error)
        n += gradient * gradient
        self._pull[features] = (
            z
            + gradient
            - (np.sqrt(n) - sqrt_n) / self._training.learning_rate * weights
        )
        self._squares[features] = n

    def _leader(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        config = self._training
        soft_thresholded = np.clip(z, -config.l1, config.l1) - z
        return soft_thresholded / (
            (config.smoothing + sqrt_n) / config.learning_rate + config.l2
        )


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a classifier on the ``text`` and ``lang`` columns; ``doc_id`` is used only for sampling.

    Rows with no label or no letters are ignored, and if no rows remain the model has no languages.
    Rows are not deduplicated. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    labelled = docs.filter(col("lang").isNotNull() & _has_letter("text"))
    labelled = labelled.select("lang", "text", xxhash64("doc_id", "text").alias("draw"))
    lang_stats = labelled.groupBy("lang").agg(
        count("*").alias("documents"), F.min("draw").alias("first_draw")
    )
    lang_stats = lang_stats.take(MAX_LANGUAGES + 1)
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    languages = tuple(sorted(row.lang for row in lang_stats))
    weights = np.zeros((len(languages), _NUM_FEATURES), np.float32)
    if not languages:
        return LanguageModel(
            languages, np.ones(_NUM_FEATURES, np.float32), weights, 1.0
        )
    idf = _inverse_document_frequencies(
        labelled, sum(row.documents for row in lang_stats)
    )
    fitted = _build_training_examples(labelled, lang_stats, config).mapInArrow(
        lambda batches: _fit(batches, languages, idf, config),
        "places binary, weights binary, temperature double",
    )
    nonzero_indices, nonzero_weights, temperature = fitted.collect()[0]
    weights.flat[np.frombuffer(nonzero_indices, np.uint32)] = np.frombuffer(
        nonzero_weights, np.float32
    )
    return LanguageModel(languages, idf, weights, temperature)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` columns using ``LanguageModel.predict``. No rows are dropped."""
    prediction = model.predict("text")
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the rows, unchanged, that are classified as one of ``languages`` with at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Texts with no letters are always dropped.
    If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(_has_letter("text"))
    scored = with_column_computed_once(
        docs.select(struct("*").alias("row")), "verdict", model.predict("row.text")
    )
    is_match = col("verdict.lang_pred").isin(*(languages or model.languages)) & (
        col("verdict.score") >= min_score
    )
    return scored.filter(is_match).select("row.*")


def ngram_counts(texts: list[str], fold_table: CharacterTable) -> SparseVectors:
    """Count hashed character 1- to 4-grams after lowercasing and collapsing word separators to a single space."""
    code_points, offsets = flatten_code_points([f" {text} " for text in texts])
    symbols = fold_table(code_points)
    keep_mask = symbols != _SPACE
    has_letter = np.logical_or.reduceat(
        keep_mask & (symbols < _COMBINING_MARK_FLAG), offsets[:-1]
    )
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets[:-1]] = True
    symbols = symbols[keep_mask]
    row_bits = owners(offsets, np.uint32)[keep_mask] << np.uint32(FEATURE_BITS)
    hashes = np.ones(len(symbols) + 1, np.uint32)
    keys = []
    for shift in range(min(MAX_NGRAM_LENGTH, len(symbols))):
        hashes = (hashes[:-1] + symbols[shift:]) * _NGRAM_MULTIPLIER
        hashes ^= hashes >> np.uint32(15)
        key = row_bits[shift:] | (hashes >> np.uint32(32 - FEATURE_BITS))
        keys.append(key[row_bits[shift:] == row_bits[: len(key)]])
    sorted_keys = np.sort(np.concatenate(keys))
    starts, counts = runs(sorted_keys)
    sorted_keys = sorted_keys[starts]
    bounds = np.searchsorted(
        sorted_keys,
        np.arange(len(texts) + 1, dtype=np.uint32) << np.uint32(FEATURE_BITS),
    )
    return SparseVectors(
        bounds,
        (sorted_keys % _NUM_FEATURES).astype(np.intp),
        counts.astype(np.float32),
        has_letter,
    )


def tf_idf(counts: SparseVectors, idf: np.ndarray) -> SparseVectors:
    """Compute L2-normalised TF-IDF vectors with sublinear (logarithmic) term frequencies."""
    values = (1 + np.log(counts.values)) * idf.take(counts.features)
    norms = np.sqrt(np.add.reduceat(values * values, counts.offsets[:-1]))
    return counts._replace(values=values / np.repeat(norms, np.diff(counts.offsets)))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the softmax temperature that minimises cross-entropy.

    The targets are smoothed as in Platt scaling; otherwise a perfectly classified sample would drive it to 0.
    The loss is convex in the inverse temperature, so bisection on its derivative finds the minimum.
    """
    n_examples, n_languages = logits.shape
    targets = (1 + n_examples * np.eye(n_languages)[labels]) / (
        n_examples + n_languages
    )
    low, high = 0.01, 100.0
    for _ in range(40):
        mid = (low * high) ** 0.5
        is_overconfident = ((_softmax(logits / mid) - targets) * logits).sum() > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return mid


def _inverse_document_frequencies(labelled: DataFrame, n_documents: int) -> np.ndarray:
    def count_docs_per_feature(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fold_table = CharacterTable(_fold_character)
        doc_counts = np.zeros(_NUM_FEATURES, np.int64)
        for block in iter_text_blocks(batches):
            np.add.at(
                doc_counts, ngram_counts(strings(block["text"]), fold_table).features, 1
            )
        yield pa.record_batch(
            {
                "feature": np.flatnonzero(doc_counts),
                "holders": doc_counts[doc_counts > 0],
            }
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_docs_per_feature, "feature bigint, holders bigint"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    frequencies = np.zeros(_NUM_FEATURES)
    frequencies[totals["feature"].to_numpy()] = totals["holders"].to_numpy()
    return (1 + np.log((1 + n_documents) / (1 + frequencies))).astype(np.float32)


def _build_training_examples(
    labelled: DataFrame, lang_stats: list[Row], config: TrainingConfig
) -> DataFrame:
    """Return the sample in training order: reshuffled for each epoch, followed by the calibration holdout."""
    max_rows = config.rows_per_language

    def get_hash_cutoff(stats: Row) -> int:
        """Keep about twice the sample size, so no task sorts a whole language, and at least one row despite ties."""
        span = (
            (_SAMPLE_HASH_RANGE.max - _SAMPLE_HASH_RANGE.min)
            * min(2 * max_rows, stats.documents)
            // stats.documents
        )
        return max(stats.first_draw, _SAMPLE_HASH_RANGE.min + span)

    hash_cutoffs = create_map(
        *(lit(item) for row in lang_stats for item in (row.lang, get_hash_cutoff(row)))
    )
    sample = (
        labelled.filter(col("draw") <= hash_cutoffs[col("lang")])
        .withColumn(
            "turn", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("turn") <= max_rows)
    )
    is_holdout = col("turn") % _CALIBRATION_SHARE == 0
    epochs = when(is_holdout, lit([config.epochs])).otherwise(
        lit(list(range(config.epochs)))
    )
    examples = sample.select("lang", "text", "draw", explode(epochs).alias("epoch"))
    return (
        examples.withColumn("draw", xxhash64("draw", "epoch"))
        .repartition(1)
        .sortWithinPartitions("epoch", "draw")
    )


def _fit(
    batches: Iterable[pa.RecordBatch],
    languages: tuple[str, ...],
    idf: np.ndarray,
    config: TrainingConfig,
) -> Iterator[pa.RecordBatch]:
    """Train on each example's full text, augmented with excerpts that simulate short documents."""
    optimizer = FtrlOptimizer(len(languages), config)
    fold_table = CharacterTable(_fold_character)
    weights, logits, labels = None, [], []
    for block in iter_text_blocks(batches):
        columns = block.select(["lang", "draw", "epoch"]).to_pydict().values()
        for text, lang, sample_hash, epoch in zip(strings(block["text"]), *columns):
            excerpts = [
                (sample_hash % (len(text) - size), size)
                for size in _EXCERPT_LENGTHS
                if size < len(text)
            ]
            vectors = tf_idf(
                ngram_counts(
                    [text, *(text[pos : pos + size] for pos, size in excerpts)],
                    fold_table,
                ),
                idf,
            )
            if epoch < config.epochs:
                for start, end in zip(vectors.offsets[:-1], vectors.offsets[1:]):
                    optimizer.learn(
                        vectors.features[start:end],
                        vectors.values[start:end],
                        languages.index(lang),
                    )
            else:
                weights = optimizer.weights() if weights is None else weights
                logits.extend(vectors.times(weights))
                labels.extend([languages.index(lang)] * (1 + len(excerpts)))
    weights = optimizer.weights().ravel()
    yield pa.record_batch(
        {
            "places": [np.flatnonzero(weights).astype(np.uint32).tobytes()],
            "weights": [weights[weights != 0].tobytes()],
            "temperature": [
                (
                    fit_temperature(np.array(logits, np.float64), np.array(labels))
                    if labels
                    else 1.0
                )
            ],
        }
    )


def _has_letter(column_name: str) -> Column:
    return col(column_name).rlike(r"\p{L}")


def _fold_character(character: str) -> int:
    if character.isalpha():
        return ord(character.lower()[0])
    return (
        _COMBINING_MARK_FLAG | ord(character)
        if unicodedata.category(character).startswith("M")
        else _SPACE
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
