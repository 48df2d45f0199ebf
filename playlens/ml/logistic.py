"""Fit many regularized multinomial logistic regressions in a few shared passes over the data.

MLlib makes one pass per L-BFGS step: hundreds for one weakly regularized model on these nearly
separable classes, and over ten thousand for a cross-validated grid. With about a dozen terms, exact
Hessians are cheap, so each pass here aggregates the loss, gradient and Hessian of all unconverged
models at once. Proximal Newton steps (Lee, Sun and Saunders, 2014) converge in 10 to 30 passes.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from playlens.ml.examples import Examples
from playlens.ml.features import label_index
from playlens.ml.passes import add_up, iter_chunks
from playlens.schemas import CATEGORY, LABELS
from playlens.sources.scratch import cached

MAX_PASSES = 200
# A model has converged when its next step's predicted decrease is below this fraction of its objective.
TOLERANCE = 1e-5

_NUM_CLASSES = len(LABELS)
_CHUNK_ROWS = 16_384
_ABSENT_CLASS_INTERCEPT = -1e9
_DAMPING = 1e-10
_ROUNDING_TOLERANCE = 1e-14
_SUFFICIENT_DECREASE = 1e-4
_BACKTRACKING_RANGE = (0.001, 0.95)


@dataclass(frozen=True)
class Problem:
    """Training settings for one model.

    The penalty has weight `1 / inverse_strength` relative to the summed loss.
    """

    inverse_strength: float = 1.0
    penalty: str = "l2"
    balanced: bool = False
    fit_blocks: Collection[int] | None = None
    check_block: int | None = None

    def __post_init__(self) -> None:
        if self.penalty not in ("l1", "l2") or self.inverse_strength <= 0:
            raise ValueError(
                "A logistic model needs the penalty l1 or l2 and a positive strength"
            )


@dataclass(frozen=True)
class FitResult:
    """A fitted model.

    `coefficients` has one row per label and one column per scaled feature, then the intercept.
    `objective` is the mean loss plus the penalty per row; `check_matrix` is the confusion matrix
    on the problem's validation block.
    """

    coefficients: np.ndarray
    objective: float
    check_matrix: list[list[int]]


def fit_all(examples: Examples, problems: Sequence[Problem]) -> list[FitResult]:
    """Fit every problem on the scaled features. Raise `RuntimeError` if any fails to converge."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in iter_chunks(batches, _CHUNK_ROWS):
            yield pa.record_batch(
                {"columns": [np.stack(columns, dtype=float).tobytes()]}
            )

    scaled_df = examples.frame.select(
        "block",
        label_index(LABELS, CATEGORY).alias("label"),
        *examples.scaling.columns(examples.features),
        lit(1.0).alias("intercept"),
    )
    searches = [_NewtonSearch(examples, problem) for problem in problems]
    unconverged = searches
    # Cache packed chunks, which reach tasks as is. Plain rows would be converted on every pass.
    with cached(scaled_df.mapInArrow(pack_batches, "columns binary")) as chunks_df:
        for _ in range(MAX_PASSES):
            for search, aggregates in zip(
                unconverged, _one_pass(chunks_df, examples.partitions, unconverged)
            ):
                search.advance(*aggregates)
            unconverged = [search for search in unconverged if not search.finished]
            if not unconverged:
                break
    if unconverged:
        raise RuntimeError(
            f"{len(unconverged)} models have not converged in {MAX_PASSES} passes"
        )
    return [search.best for search in searches]


def _unpack_batches(
    batches: Iterator[pa.RecordBatch], width: int, rows: int
) -> Iterator[np.ndarray]:
    """Yield blocks, labels and terms as (columns, examples) arrays of at most `rows` examples."""
    for batch in batches:
        for packed in batch["columns"]:
            columns = np.frombuffer(packed.as_buffer()).reshape(width, -1)
            for start in range(0, columns.shape[1], rows):
                yield columns[:, start : start + rows]


def _one_pass(
    chunks_df: DataFrame, partitions: int, searches: Sequence["_NewtonSearch"]
) -> Iterator:
    """Compute the loss, gradient, Hessian and validation confusion matrix at each trial point."""
    trials = np.stack([search.trial for search in searches], axis=1)
    row_weights = np.stack([search.row_weights for search in searches])
    validation_blocks = np.array([[search.check_block] for search in searches])
    num_classes, num_models, num_terms = trials.shape
    class_i, class_j = np.triu_indices(num_classes)
    term_i, term_j = np.triu_indices(num_terms)
    shapes = [
        (num_models,),
        (num_classes, num_models, num_terms),
        (len(class_i), num_models, len(term_i)),
        (num_classes, num_models, num_classes),
    ]
    end_offsets = np.cumsum([np.prod(shape) for shape in shapes])
    chunk_rows = max(256, _CHUNK_ROWS // num_models)

    def aggregate_chunk(columns: np.ndarray, products: np.ndarray) -> np.ndarray:
        (block, label), x = columns[:2].astype(np.intp), columns[2:]
        for term, offset in enumerate(np.flatnonzero(term_i == term_j)):
            np.multiply(
                x[term], x[term:], out=products[offset : offset + num_terms - term]
            )
        weight = row_weights[:, block, label]
        y_true = np.eye(num_classes)[:, label]
        logits = (trials.reshape(-1, num_terms) @ x).reshape(
            num_classes, num_models, -1
        )
        logits -= logits.max(axis=0)
        exp_logits = np.exp(logits)
        normalizer = exp_logits.sum(axis=0)
        probs = exp_logits / normalizer
        log_loss = np.log(normalizer) - (logits * y_true[:, None]).sum(axis=0)
        same_class = (class_i == class_j)[:, None, None]
        curvature = (weight * probs)[class_i] * (same_class - probs[class_j])
        y_pred = logits.argmax(axis=0) == np.arange(num_classes)[:, None, None]
        aggregates = (
            (weight * log_loss).sum(axis=1),
            (weight * (probs - y_true[:, None])).reshape(-1, len(label)) @ x.T,
            curvature.reshape(-1, len(label)) @ products.T,
            (y_pred & (block == validation_blocks)).reshape(-1, len(label)) @ y_true.T,
        )
        return np.concatenate([aggregate.ravel() for aggregate in aggregates])

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros(end_offsets[-1])
        products = np.empty((len(term_i), chunk_rows))
        for columns in _unpack_batches(batches, 2 + num_terms, chunk_rows):
            sums += aggregate_chunk(columns, products[:, : columns.shape[1]])
        return sums

    totals = add_up(chunks_df, partitions, end_offsets[-1], aggregate_partition)
    loss, gradient, packed_hessian, confusion_matrices = map(
        np.reshape, np.split(totals, end_offsets[:-1]), shapes
    )

    hessian = packed_hessian[_symmetric_index(num_classes)][
        ..., _symmetric_index(num_terms)
    ]
    return zip(
        loss,
        gradient.transpose(1, 0, 2).reshape(num_models, -1),
        hessian.transpose(2, 0, 3, 1, 4).reshape(
            num_models, num_classes * num_terms, -1
        ),
        confusion_matrices.transpose(1, 2, 0).astype(int).tolist(),
    )


def _symmetric_index(size: int) -> np.ndarray:
    """Map each entry of a symmetric matrix to its index in the packed upper triangle."""
    index = np.zeros((size, size), dtype=int)
    index[np.triu_indices(size)] = np.arange(size * (size + 1) // 2)
    return np.maximum(index, index.T)


class _NewtonSearch:
    """Proximal Newton optimizer state for one problem.

    Each pass evaluates `trial`, and the search backtracks if the objective did not decrease enough.
    """

    def __init__(self, examples: Examples, problem: Problem) -> None:
        sizes = examples.class_sizes(problem.fit_blocks)
        weights = examples.class_weights(problem.fit_blocks, problem.balanced)
        num_rows = max(1, sum(sizes.values()))
        blocks = range(1 + max((block for block, _ in examples.counts), default=0))
        is_train_block = [
            problem.fit_blocks is None or block in problem.fit_blocks
            for block in blocks
        ]
        self.row_weights = np.outer(
            is_train_block, [weights.get(label, 0.0) / num_rows for label in LABELS]
        )
        self.check_block = -1 if problem.check_block is None else problem.check_block

        # A class with no training rows is initialized to probability 0 and therefore stays there.
        self._present = np.array([label in sizes or not sizes for label in LABELS])
        self.trial = np.zeros((_NUM_CLASSES, len(examples.features) + 1))
        self.trial[~self._present, -1] = _ABSENT_CLASS_INTERCEPT
        reg_strength = np.full(
            self.trial.shape, 1 / (problem.inverse_strength * num_rows)
        )
        reg_strength[:, -1] = 0
        self._l1 = reg_strength.ravel() * (problem.penalty == "l1")
        self._l2 = reg_strength.ravel() * (problem.penalty == "l2")

        self.best = FitResult(self.trial, np.inf, [])
        self.finished = False
        self._promised = 0.0

    def advance(
        self,
        loss: float,
        loss_gradient: np.ndarray,
        hessian: np.ndarray,
        matrix: list[list[int]],
    ) -> None:
        coefs = self.trial.ravel()
        objective = float(loss + self._l1 @ np.abs(coefs) + self._l2 @ coefs**2 / 2)
        gradient = loss_gradient + self._l2 * coefs
        if objective > self.best.objective - _SUFFICIENT_DECREASE * self._promised:
            self._shorten_step(objective, gradient + self._l1 * np.sign(coefs))
            return
        self.best = FitResult(self.trial, objective, matrix)
        damping = _damping(hessian, coefs, objective)
        next_coefs = _minimize(
            hessian + np.diag(self._l2 + damping), gradient, coefs, self._l1
        )
        self._promised = gradient @ (coefs - next_coefs) + self._l1 @ (
            np.abs(coefs) - np.abs(next_coefs)
        )
        self.trial = next_coefs.reshape(self.trial.shape)
        self.trial[self._present, -1] -= self.trial[self._present, -1].mean()
        self.finished = self._promised <= TOLERANCE * objective

    def _shorten_step(self, objective: float, gradient: np.ndarray) -> None:
        """Backtrack to the intersection of the tangents at the two ends of the step.

        A hit track is an outlier by hundreds of standard deviations, so its loss rises sharply at
        some point along the step. The tangents intersect at that point, which step halving would
        take many passes to find.
        """
        step = self.trial - self.best.coefficients
        end_slope = max(0.0, gradient @ step.ravel())
        intersection = (end_slope - (objective - self.best.objective)) / (
            end_slope + self._promised
        )
        step_size = np.clip(intersection, *_BACKTRACKING_RANGE)
        self.trial = self.best.coefficients + step_size * step
        self._promised *= step_size
        self.finished = self._promised <= TOLERANCE**2 * self.best.objective


def _damping(hessian: np.ndarray, coefs: np.ndarray, objective: float) -> np.ndarray:
    """Return damping that keeps the Hessian invertible without dominating its smallest curvature.

    When classes are separable, the coefficients grow with the number of rows, and the curvature in
    their direction falls to about the objective divided by their squared norm. More damping than
    that would make the steps very small and stall convergence.
    """
    min_curvature = objective / (coefs @ coefs) if objective and coefs.any() else np.inf
    return np.maximum(
        min(_DAMPING, min_curvature / 100), _ROUNDING_TOLERANCE * hessian.diagonal()
    )


def _minimize(
    hessian: np.ndarray, start_gradient: np.ndarray, start: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Minimize a quadratic model around `start` plus an L1 penalty, using feature-sign search.

    With the signs held fixed, the problem is a linear system. A coefficient that would change sign
    is clamped to exactly 0, and a zero coefficient joins the active set when the magnitude of its
    gradient exceeds its penalty.
    """
    coefs, signs = start.copy(), np.sign(start)
    is_active = (coefs != 0) | (l1 == 0)
    for _ in range(20 * len(coefs)):
        gradient = start_gradient + hessian @ (coefs - start) + l1 * signs
        step = np.zeros_like(coefs)
        step[is_active] = np.linalg.solve(
            hessian[np.ix_(is_active, is_active)], -gradient[is_active]
        )
        zero_crossings = np.flatnonzero((l1 > 0) & (signs * (coefs + step) < 0))
        if len(zero_crossings):
            step_sizes = -coefs[zero_crossings] / step[zero_crossings]
            first_crossing = zero_crossings[step_sizes.argmin()]
            coefs += step_sizes.min() * step
            coefs[first_crossing], signs[first_crossing], is_active[first_crossing] = (
                0.0,
                0.0,
                False,
            )
            continue
        coefs += step
        gradient = start_gradient + hessian @ (coefs - start)
        violations = np.where(is_active, 0.0, np.abs(gradient) - l1 * (1 + 1e-6))
        worst_idx = violations.argmax()
        if violations[worst_idx] <= 0:
            break
        signs[worst_idx], is_active[worst_idx] = -np.sign(gradient[worst_idx]), True
    return coefs
