"""Language identification using sparse multinomial logistic regression on character n-grams.

Spark computes the document frequencies of hashed n-grams over all training texts. The model is
trained on TF-IDF features with FTRL-Proximal (McMahan et al., 2013), whose elastic-net penalty
keeps most weights at zero. Scores are calibrated by temperature scaling on a holdout set.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, arrow_udf, col, lit, struct, when

from playlens.llm.arrays import count_sorted, iter_row_chunks, iter_text_chunks
from playlens.llm.letters import LETTERS, CaseFolder
from playlens.llm.rows import unique_column_name, limit_batch_bytes, text_or_empty
from playlens.llm.sparse import SparseRows
from playlens.llm.training import Sample, bounded_sample, mini_batches

UNDETERMINED = "und"
MAX_WEIGHTS = 1 << 25
HOLDOUT_INTERVAL = 10
TEMPERATURES = np.geomspace(1 / 16, 16, 65)

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LanguageSettings:
    """Hyperparameters for training the language classifier.

    N-grams of up to `longest_ngram` characters are hashed to `hash_bits` bits. The model is
    trained on at most `max_examples` texts, for `passes` passes of `steps` mini-batches per shard.
    `alpha` and `beta` control the learning rates, and `l1` and `l2` the regularisation strength.
    """

    longest_ngram: int = 3
    hash_bits: int = 17
    max_examples: int = 20_000
    passes: int = 3
    steps: int = 150
    batch_size: int = 16
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01


class Ngrams:
    """Hashing vectorizer for character n-grams within lowercased words, including boundaries."""

    def __init__(self, settings: LanguageSettings) -> None:
        self._fold = CaseFolder(LETTERS)
        self._longest = settings.longest_ngram
        self._bits = settings.hash_bits
        self.buckets = 1 << settings.hash_bits

    def count(self, texts: list[str]) -> SparseRows:
        """Count the n-grams in each text by hash bucket."""
        folded, offsets = self._fold(texts)
        row_keys = np.repeat(
            np.arange(len(texts), dtype=np.uint64) << self._bits, np.diff(offsets)
        )
        is_letter = folded != 0
        hashes = np.zeros(len(folded) + 1, np.uint64)
        in_word = is_letter
        keys = []
        for i in range(self._longest):
            hashes = (hashes[:-1] + folded[i:] + 1) * _GOLDEN_RATIO
            hashes ^= hashes >> 32
            if i == 1:
                in_word = is_letter[:-1] | is_letter[1:]
            elif i > 1:
                in_word = in_word[:-1] & is_letter[i - 1 : -1]
            keys.append(
                (hashes >> (64 - self._bits) | row_keys[: len(hashes)])[in_word]
            )
        unique_keys, counts = count_sorted(np.sort(np.concatenate(keys)).view(np.int64))
        lengths = np.bincount(unique_keys >> self._bits, minlength=len(texts))
        return SparseRows(lengths, unique_keys % self.buckets, counts)


class TfIdf:
    """TF-IDF featurizer with sublinear term frequencies and L2 normalisation.

    Buckets unseen during training all map to feature index 0, with a value of 0.
    """

    def __init__(self, ngrams: Ngrams, doc_freqs: np.ndarray, num_docs: int) -> None:
        self._ngrams = ngrams
        seen = doc_freqs > 0
        self._slots = (np.cumsum(seen) * seen).astype(np.int32)
        self._rarity = np.append(0, 1 + np.log((1 + num_docs) / (1 + doc_freqs[seen])))
        self.width = len(self._rarity)

    def __call__(self, texts: list[str]) -> SparseRows:
        counts = self._ngrams.count(texts)
        indices = self._slots[counts.slots]
        values = (1 + np.log(counts.values)) * self._rarity[indices]
        norms = np.sqrt(np.maximum(counts.row_sums(values**2), 1))
        return SparseRows(
            counts.lengths, indices, np.float32(values / counts.per_entry(norms))
        )


@dataclass(frozen=True)
class LanguageModel:
    """Classifier with one weight vector per language and at most `MAX_WEIGHTS` weights in total."""

    languages: tuple[str, ...]
    features: TfIdf
    weights: np.ndarray
    temperature: float = 1.0

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """Return class probabilities with shape `(num_languages, num_texts)`."""
        return np.exp(
            _log_softmax(self.features(texts).times(self.weights) / self.temperature)
        )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=0)


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def compute_document_frequencies(texts: DataFrame, ngrams: Ngrams) -> np.ndarray:
    """For each hash bucket, count the rows whose `text` contains an n-gram in that bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ngrams.buckets, np.int64)
        for chunk in iter_row_chunks(batches):
            np.add.at(counts, ngrams.count(chunk["text"].to_pylist()).slots, 1)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "bucket bigint, n bigint"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    doc_freqs = np.zeros(ngrams.buckets, np.int64)
    doc_freqs[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return doc_freqs


def _compute_ftrl_weights(state: np.ndarray, settings: LanguageSettings) -> np.ndarray:
    """Compute the weights that minimise the regularised loss from the two FTRL accumulators."""
    linear, grad_sq = state
    thresholded = np.sign(linear) * np.maximum(np.abs(linear) - settings.l1, 0)
    return -thresholded / (
        (settings.beta + np.sqrt(grad_sq)) / settings.alpha + settings.l2
    )


def _select_holdout(labels: np.ndarray) -> np.ndarray:
    """Flag every tenth example per language, so very rare languages lose no training data."""
    is_holdout = np.zeros(len(labels), bool)
    for label in np.unique(labels):
        is_holdout[
            np.flatnonzero(labels == label)[HOLDOUT_INTERVAL - 1 :: HOLDOUT_INTERVAL]
        ] = True
    return is_holdout


def _train_ftrl(
    settings: LanguageSettings,
    state: np.ndarray,
    features: SparseRows,
    labels: np.ndarray,
    random: np.random.Generator,
) -> None:
    train_rows = np.flatnonzero(~_select_holdout(labels))
    for rows in mini_batches(train_rows, settings.steps, settings.batch_size, random):
        batch, active_cols = features.take(rows).narrowed()
        linear, grad_sq = active_state = state[:, :, active_cols]
        weights = _compute_ftrl_weights(active_state, settings)
        errors = np.exp(_log_softmax(batch.times(weights)))
        errors[labels[rows], np.arange(len(rows))] -= 1
        gradient = batch.weighted_sums(errors, len(active_cols))
        sigma = (np.sqrt(grad_sq + gradient**2) - np.sqrt(grad_sq)) / settings.alpha
        state[:, :, active_cols] = (
            linear + gradient - sigma * weights,
            grad_sq + gradient**2,
        )


def _calibrate_temperature(
    sample: Sample, featurize: TfIdf, weights: np.ndarray
) -> float:
    """Select the temperature that minimises cross-entropy on the holdout set.

    Labels are smoothed as in Platt scaling; otherwise perfect predictions would drive the
    temperature to 0.
    """

    def compute_losses(features: SparseRows, labels: np.ndarray) -> np.ndarray:
        rows = np.flatnonzero(_select_holdout(labels))
        log_probs = _log_softmax(
            features.take(rows).times(weights)[..., None] / TEMPERATURES
        )
        log_likelihood = log_probs[labels[rows], np.arange(len(rows))].sum(axis=0)
        return np.concatenate(
            [[len(rows)], -log_likelihood, -log_probs.mean(axis=0).sum(axis=0)]
        )

    totals = sample.total(featurize, compute_losses, 1 + 2 * len(TEMPERATURES))
    num_rows, (nll, uniform_loss) = totals[0], totals[1:].reshape(2, -1)
    return (
        float(TEMPERATURES[np.argmin(num_rows * nll + 2 * uniform_loss)])
        if num_rows
        else 1.0
    )


def fit_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a classifier that predicts `lang` from `text`.

    Rows with a null language or no letters are ignored. Duplicate rows count towards document
    frequencies but are deduplicated in the training sample. If there are no valid rows, the model
    has no languages.
    """
    limit_batch_bytes(docs)
    valid_df = docs.filter(col("lang").isNotNull() & _has_letter())
    max_languages = MAX_WEIGHTS >> settings.hash_bits
    counts = dict(valid_df.groupBy("lang").count().limit(max_languages + 1).collect())
    if len(counts) > max_languages:
        raise ValueError(f"More than {max_languages} languages need fewer hash_bits")
    languages = tuple(sorted(counts))
    ngrams = Ngrams(settings)
    label = array_position(lit(list(languages)).cast("array<string>"), col("lang")) - 1
    train_df = valid_df.select(
        text_or_empty().alias("text"), label.cast("int").alias("label")
    )
    tfidf = TfIdf(
        ngrams, compute_document_frequencies(train_df, ngrams), sum(counts.values())
    )
    state = np.zeros((2, len(languages), tfidf.width))
    if not languages:
        return LanguageModel(languages, tfidf, state[0])
    with bounded_sample(train_df, settings.max_examples) as sample:
        state = sample.fit(
            tfidf, partial(_train_ftrl, settings), state, settings.passes
        )
        weights = _compute_ftrl_weights(state, settings)
        temperature = _calibrate_temperature(sample, tfidf, weights)
    return LanguageModel(languages, tfidf, weights, temperature)


def _predict_language(model: LanguageModel) -> Column:
    @arrow_udf("language string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages = pa.array(model.languages)
        for texts in iter_text_chunks(batches):
            probs = model.probabilities(texts.to_pylist())
            predictions = [
                languages.take(probs.argmax(axis=0)),
                pa.array(probs.max(axis=0)),
            ]
            yield pa.StructArray.from_arrays(predictions, ["language", "score"])

    unknown = struct(lit(UNDETERMINED).alias("language"), lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    return when(_has_letter(), predict(text_or_empty())).otherwise(unknown)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the predicted language of each full text, and its probability `score`.

    Null texts and texts without letters get `und` and a score of 0, as do all texts if the model
    has no languages. Ties are broken alphabetically. Only `text` is read, so other columns may be
    null and duplicate rows are allowed.
    """
    limit_batch_bytes(docs)
    pred_col = unique_column_name(docs, "answer")
    outputs = {"lang_pred": col(pred_col)["language"], "score": col(pred_col)["score"]}
    return (
        docs.withColumn(pred_col, _predict_language(model))
        .withColumns(outputs)
        .drop(pred_col)
    )


def filter_by_language_confidence(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.2
) -> DataFrame:
    """Return the rows whose language is predicted with sufficient confidence, unchanged.

    A text must contain a letter, and its score must be at least a `min_margin` fraction of the way
    from the uniform baseline to 1. If the model has fewer than two languages, the score is
    uninformative and only the letter check applies.
    """
    limit_batch_bytes(docs)
    if len(model.languages) < 2:
        return docs.filter(_has_letter())
    baseline = 1 / len(model.languages)
    return docs.filter(
        _predict_language(model)["score"] >= baseline + min_margin * (1 - baseline)
    )
