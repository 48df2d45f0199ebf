"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a short vector of latent factors. The inner product of two terms'
factors models their pairwise interaction, so the model can learn that an insult combined with the
mention of a group is toxic even if neither is toxic alone.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count, count_if, xxhash64

from playlens.llm.arrays import iter_row_chunks, find_run_starts, iter_text_chunks
from playlens.llm.letters import LETTERS_AND_DIGITS, CaseFolder, Words
from playlens.llm.rows import limit_batch_bytes, text_or_empty
from playlens.llm.sparse import SparseRows
from playlens.llm.training import Sample, bounded_sample, mini_batches
from playlens.sources.scratch import materialize

TERM_BITS = 44
WILSON_DEVIATIONS = 3
INITIAL_FACTOR_SCALE = 0.02


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters.

    Training uses at most `max_examples` labelled documents. Terms are words and their prefixes of
    `stem_lengths` characters; the `max_terms` most informative ones form the vocabulary.
    Each of the `passes` runs `steps` mini-batches per shard, masking a `dropout` fraction of the
    terms to prevent co-adaptation.
    """

    max_examples: int = 40_000
    stem_lengths: tuple[int, ...] = (3, 4, 5, 6, 7, 8)
    max_terms: int = 20_000
    factors: int = 8
    passes: int = 4
    steps: int = 400
    batch_size: int = 16
    learning_rate: float = 1.0
    factor_learning_rate: float = 0.1
    l2: float = 1e-4
    dropout: float = 0.35


class HashedTerms:
    """Extracts the distinct hashed terms of each text, ignoring case and punctuation."""

    def __init__(self, stem_lengths: tuple[int, ...]) -> None:
        self._fold = CaseFolder(LETTERS_AND_DIGITS)
        self._stem_lengths = stem_lengths

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of text indices and term hashes, sorted by index and then hash."""
        folded, offsets = self._fold(texts)
        words = Words(folded)
        text_idx = np.repeat(
            np.arange(len(texts)), np.diff(words.starts.searchsorted(offsets))
        )
        hashes = np.array(
            [words.hashes(length) for length in (None, *self._stem_lengths)]
        )
        keys = np.sort(
            (hashes >> (64 - TERM_BITS)).view(np.int64) | text_idx << TERM_BITS,
            axis=None,
        )
        keys = keys[find_run_starts(keys)]
        return keys >> TERM_BITS, keys & ((1 << TERM_BITS) - 1)


@dataclass(frozen=True)
class TermFeatures:
    """Vectorizes texts over the `known` vocabulary.

    A term's value is its salience plus the inverse square root of the text's term count. Salient
    terms thus weigh about the same in short and long texts, and ordinary terms do not dominate.
    """

    terms: HashedTerms
    known: np.ndarray
    salience: np.ndarray

    def __call__(self, texts: list[str]) -> SparseRows:
        text_idx, term_hashes = self.terms(texts)
        term_counts = np.bincount(text_idx, minlength=len(texts))
        vocab_idx = (
            pc.index_in(term_hashes, pa.array(self.known)).fill_null(-1).to_numpy()
        )
        text_idx = text_idx[vocab_idx >= 0]
        vocab_idx = vocab_idx[vocab_idx >= 0]
        values = np.float32(self.salience[vocab_idx] + term_counts[text_idx] ** -0.5)
        return SparseRows(
            np.bincount(text_idx, minlength=len(texts)), vocab_idx, values
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Row 0 of `parameters` holds the term weights, then the bias; other rows hold the factors."""

    features: TermFeatures
    parameters: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        return _forward(self.parameters, self.features(texts))[0]


def _forward(
    parameters: np.ndarray, batch: SparseRows
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's probability and factor sums. Pairwise interactions take linear time."""
    sums = batch.times(parameters)
    self_interactions = batch.row_sums(
        (parameters[1:] ** 2).sum(axis=0)[batch.slots] * batch.values**2
    )
    logits = (
        parameters[0, -1]
        + sums[0]
        + ((sums[1:] ** 2).sum(axis=0) - self_interactions) / 2
    )
    return np.exp(-np.logaddexp(0, -logits)), sums[1:]


def _run_gradient_descent(
    settings: ToxicitySettings,
    parameters: np.ndarray,
    features: SparseRows,
    labels: np.ndarray,
    random: np.random.Generator,
) -> None:
    """Minimize log loss in place, taking smaller steps for examples with a large feature norm."""
    learning_rates = np.array(
        [settings.learning_rate, *[settings.factor_learning_rate] * settings.factors]
    )
    for row_idx in mini_batches(
        np.arange(len(labels)), settings.steps, settings.batch_size, random
    ):
        batch, used_columns = features.take(row_idx).narrowed()
        keep_mask = random.random(len(batch.slots)) >= settings.dropout
        batch = batch.with_values(batch.values * keep_mask)
        squared_batch = batch.with_values(batch.values**2)
        batch_params = parameters[:, np.append(used_columns, -1)]
        probabilities, factor_sums = _forward(batch_params, batch)
        errors = (probabilities - labels[row_idx]) / (
            1 + batch.row_sums(squared_batch.values)
        )

        gradient = batch.weighted_sums(
            np.vstack([errors, errors * factor_sums]), len(used_columns)
        )
        gradient[1:] -= batch_params[1:, :-1] * squared_batch.weighted_sums(
            errors[None], len(used_columns)
        )
        parameters[:, used_columns] -= learning_rates[:, None] * (
            gradient + settings.l2 * batch_params[:, :-1]
        )
        parameters[0, -1] -= settings.learning_rate * errors.mean()


def _select_term_features(
    sample: Sample, base_rate: float, settings: ToxicitySettings
) -> TermFeatures:
    """Select the terms with the highest chi-square statistic against the label.

    A term's salience is how far the Wilson lower bound on the toxic rate of texts containing it
    exceeds the overall `base_rate`, scaled to [0, 1].
    """
    extract_terms = HashedTerms(settings.stem_lengths)

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_row_chunks(batches):
            text_idx, term_hashes = extract_terms(batch["text"].to_pylist())
            unique_terms, term_idx, doc_counts = np.unique(
                term_hashes, return_inverse=True, return_counts=True
            )
            toxic_counts = np.bincount(
                term_idx, batch["label"].to_numpy()[text_idx]
            ).astype(np.int64)
            yield pa.record_batch(
                {"term": unique_terms, "texts": doc_counts, "toxic": toxic_counts}
            )

    residual = col("toxic") - col("texts") * base_rate
    top_terms = (
        sample.rows.mapInArrow(count_terms, "term bigint, texts bigint, toxic bigint")
        .groupBy("term")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .filter(col("texts") > 1)
        .orderBy((residual * residual / col("texts")).desc(), "term")
        .limit(settings.max_terms)
        .toArrow()
    )
    vocabulary, doc_counts, toxic_counts = (
        column.to_numpy() for column in top_terms.columns
    )
    z = WILSON_DEVIATIONS
    margin = z * np.sqrt(toxic_counts * (1 - toxic_counts / doc_counts) + z**2 / 4)
    lower_bounds = (toxic_counts + z**2 / 2 - margin) / (doc_counts + z**2)
    return TermFeatures(
        extract_terms,
        vocabulary,
        np.maximum(lower_bounds - base_rate, 0) / (1 - base_rate),
    )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train a model on `docs`. `labels` has the columns `doc_id` and `toxic`, where 1 is toxic.

    Null labels and labels without an id or a matching document are ignored. A document with
    several labels is toxic if any is positive. With no labels, every text scores 0.5.
    """
    limit_batch_bytes(docs)
    doc_labels = (
        labels.filter(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int") == 1).cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
    )
    sampled_labels = materialize(
        doc_labels.orderBy(xxhash64("doc_id")).limit(settings.max_examples)
    )
    labelled_docs = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    with bounded_sample(labelled_docs, settings.max_examples) as sample:
        doc_count, toxic_count = sample.rows.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        base_rate = (toxic_count + 1) / (doc_count + 2)
        features = _select_term_features(sample, base_rate, settings)
        shape = (1 + settings.factors, len(features.known) + 1)
        initial_params = np.random.default_rng(0).normal(
            scale=INITIAL_FACTOR_SCALE, size=shape
        )
        initial_params[0] = 0
        initial_params[0, -1] = np.log(base_rate / (1 - base_rate))
        update_params = partial(_run_gradient_descent, settings)
        return ToxicityModel(
            features,
            sample.fit(features, update_params, initial_params, settings.passes),
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability from 0 to 1 that the text as a whole is toxic.

    Null or empty text scores the same as text with no known terms. Only the text is used, so other
    columns may be null and rows may be duplicated. Empty input produces empty output.
    """

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            yield pa.array(model.scores(texts.to_pylist()))

    limit_batch_bytes(docs)
    return docs.withColumn("score", score(text_or_empty()))
