"""Distributed Newton solver for linear models with too many weights for a single machine.

A row has a few dense features and, per text column, one active 0/1 *indicator* out of possibly
millions. The dense features, the intercept and the most frequent indicators form the *head*, whose
full Hessian is aggregated and solved on the driver. The remaining weights are stored in a DataFrame
of weight partitions (*slabs*) and updated with diagonal Newton steps. This ignores the cross terms
between rare indicators and other features. Anderson acceleration (Anderson, 1965) compensates by
combining the last few steps, and needs only their inner products.

In each pass, every slab sends each shard of rows only the weights that shard uses, and receives
their derivatives. All problems share the same passes, and the slabs are checkpointed after each
one. Frequent values belong to the head, so hot keys cannot skew a slab.
"""

from __future__ import annotations

import itertools
import math
import pickle
import warnings
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData

from foldsmith.functions.records import Record, map_records
from foldsmith.learning.blocks import Block
from foldsmith.learning.keyed import FAN_IN
from foldsmith.learning.losses import LOGISTIC
from foldsmith.learning.newton import (
    LASSO_DAMPING,
    Problem,
    Solution,
    solve_lasso_subproblem,
    solve_scaled,
)
from foldsmith.learning.passes import merged
from foldsmith.learning.table import TrainingTable
from foldsmith.session import checkpoint_frame, get_shuffle_partitions

COMMON_INDICATORS = 256
SLAB_WEIGHTS = 1 << 18
OCCURRENCES_PER_WEIGHT_PARTITION = 1 << 22
ANDERSON_HISTORY_SIZE = 4
# Process rows in chunks that fit in the CPU cache.
CHUNK_ROWS = 1 << 14
# The predicted decrease underestimates the remaining gain, so scale the tolerance down by this.
PREDICTED_DECREASE_RATIO = 1e-3

_MESSAGE_SCHEMA = "slab int, shard int, content binary"
_WEIGHT_PARTITION_SCHEMA = "slab int, content binary, reports binary"
_WEIGHT_PARTITION_MARKER = -1


@dataclass(frozen=True)
class FeatureLayout:
    """The split of a block's columns into ``dense`` features and ``coded`` indicator columns.

    Codes are ordered by descending frequency. Those outside the head are assigned round-robin to
    ``slabs`` weight partitions.
    """

    dense: list[int]
    coded: list[int]
    indicators: int
    common: int
    slabs: int

    @classmethod
    def of(
        cls, encoded_mask: Sequence[bool], indicators: int, rows: int, n_problems: int
    ) -> FeatureLayout:
        """Build a layout that bounds both the weights and their occurrences per slab."""
        dense, encoded = (
            np.flatnonzero(np.equal(encoded_mask, flag)).tolist()
            for flag in (False, True)
        )
        n_common = min(indicators, COMMON_INDICATORS)
        n_rare = indicators - n_common
        min_slabs = max(
            n_rare * n_problems / SLAB_WEIGHTS,
            rows * len(encoded) / OCCURRENCES_PER_WEIGHT_PARTITION,
        )
        return cls(
            dense,
            encoded,
            indicators,
            n_common,
            max(min(math.ceil(min_slabs), n_rare), 1),
        )

    def codes_in(self, slab: int) -> np.ndarray:
        """Return the codes assigned to a slab, in ascending order."""
        return np.arange(self.common + slab, self.indicators, self.slabs)

    def slots(self, codes: np.ndarray) -> np.ndarray:
        """Return the index of each rare code within its slab."""
        return (codes - self.common) // self.slabs


class _StepUpdate(NamedTuple):
    """Whether the last iterate was accepted, plus the next mixing coefficients and step size."""

    kept: bool = True
    mix: np.ndarray = np.ones(1)
    step: float = 1.0


class _StepStats(NamedTuple):
    """The penalty, predicted decrease and step inner products for a subset of the weights."""

    penalty: float
    promised: float
    products: np.ndarray

    def __add__(self, other: _StepStats) -> _StepStats:
        return _StepStats(*(left + right for left, right in zip(self, other)))


class _HeadSums(NamedTuple):
    loss: float
    gradient: np.ndarray
    hessian: np.ndarray

    def __add__(self, other: _HeadSums) -> _HeadSums:
        return _HeadSums(*(left + right for left, right in zip(self, other)))


@dataclass
class _IterateHistory:
    """Recent iterates (``points``) and their Newton ``targets`` for some of a problem's weights."""

    ridge: float
    lasso: float
    start: np.ndarray
    points: list[np.ndarray] = field(default_factory=list)
    targets: list[np.ndarray] = field(default_factory=list)

    def moved(self, update: _StepUpdate) -> np.ndarray:
        """Trim the history according to ``update`` and return the next iterate to evaluate."""
        if not self.points:
            return self.start
        window = slice(-ANDERSON_HISTORY_SIZE, None) if update.kept else slice(-1)
        self.points, self.targets = self.points[window], self.targets[window]
        mixed_target = update.mix @ self.targets[-len(update.mix) :]
        if self.lasso:
            mixed_target = np.where(
                mixed_target * self.targets[-1] > 0, mixed_target, 0
            )
        return (
            self.points[-1] + update.step * (mixed_target - self.points[-1])
        ).astype(self.start.dtype)

    def record(
        self, point: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
    ) -> _StepStats:
        """Store ``point`` and its Newton target, and return the step statistics.

        ``hessian`` is either the full Hessian of the loss or its diagonal.
        """
        gradient = gradient + self.ridge * point
        damping = self.ridge + self.lasso * LASSO_DAMPING
        if hessian.ndim == 1:
            hessian, multiply = hessian + damping, np.multiply
            newton_point = point - gradient / hessian
            target = np.sign(newton_point) * np.maximum(
                np.abs(newton_point) - self.lasso / hessian, 0
            )
        else:
            hessian = hessian + np.diag(damping + 1e-13 * np.diag(hessian))
            multiply = np.matmul
            target = point - solve_scaled(hessian, gradient)
            if self.lasso:
                target = solve_lasso_subproblem(hessian, gradient, point, self.lasso)
        self.points.append(point)
        self.targets.append(target.astype(point.dtype))
        steps = np.subtract(self.targets, self.points, dtype=float)
        point = point.astype(float)
        products = multiply(steps, hessian) @ steps.T
        l1_norm = np.abs(point).sum()
        l1_decrease = self.lasso * (l1_norm - np.abs(point + steps[-1]).sum())
        predicted_decrease = l1_decrease - gradient @ steps[-1] - products[-1, -1] / 2
        return _StepStats(
            self.ridge * point @ point / 2 + self.lasso * l1_norm,
            predicted_decrease,
            products,
        )


class _PassInstruction(NamedTuple):
    """The step update and head weights to evaluate for one problem in a pass."""

    problem: Problem
    move: _StepUpdate
    head: np.ndarray


class _DriverState:
    """Driver-side state of one problem: its head weights, best solution and next instruction."""

    def __init__(self, problem: Problem, layout: FeatureLayout):
        start = np.zeros(len(layout.dense) + 1 + layout.common)
        start[len(layout.dense)] = problem.start[-1]
        self.head = _IterateHistory(problem.ridge[0], problem.lasso, start)
        self.order = _PassInstruction(problem, _StepUpdate(), start)
        self.best = Solution(start, np.inf)

    def advance(self, sums: _HeadSums, slabs: _StepStats) -> None:
        """Accept the last iterate if it lowers the objective, or backtrack without acceleration."""
        problem, update, point = self.order
        stats = slabs + self.head.record(point, sums.gradient, sums.hessian)
        if (objective := float(sums.loss + stats.penalty)) < self.best.objective:
            converged = (
                stats.promised
                <= PREDICTED_DECREASE_RATIO * problem.tolerance * objective
            )
            self.best = Solution(point, objective, bool(converged))
            coefficients = _anderson_coefficients(
                stats.products[-ANDERSON_HISTORY_SIZE:, -ANDERSON_HISTORY_SIZE:]
            )
            update = _StepUpdate(True, coefficients, min(2 * update.step, 1))
        else:
            update = _StepUpdate(False, step=update.step / 2)
        self.order = _PassInstruction(problem, update, self.head.moved(update))


def _anderson_coefficients(gram: np.ndarray) -> np.ndarray:
    """Return coefficients that sum to 1 and minimise the norm of the combined steps.

    ``gram`` holds the inner products of the steps.
    """
    last = np.eye(len(gram))[-1]
    differences = np.eye(len(gram))[:-1] - last
    return (
        last
        - np.linalg.lstsq(
            differences @ gram @ differences.T, differences @ gram @ last
        )[0]
        @ differences
    )


def minimise_wide(
    table: TrainingTable, layout: FeatureLayout, problems: Sequence[Problem]
) -> tuple[list[Solution], DataFrame]:
    """Return each problem's head solution, and a DataFrame of ``weights`` per rare ``code``.

    Each ``weights`` array has one entry per problem.
    """
    spark = table.spark
    n_partitions = max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    shards_df = (
        table.shards()
        .repartitionById(n_partitions, "shard")
        .sortWithinPartitions("shard")
        .persist()
    )
    states = [_DriverState(problem, layout) for problem in problems]
    try:
        slabs_df = _init_weight_partitions(shards_df.groupBy("shard"), layout, problems)
        for n_passes in itertools.count():
            active = {
                problem_id: state.order
                for problem_id, state in enumerate(states)
                if not state.best.converged
                and n_passes < problems[problem_id].max_passes
            }
            if not active:
                break
            instructions = spark.sparkContext.broadcast(active)
            slabs_df = checkpoint_frame(
                _run_pass(
                    slabs_df,
                    shards_df.groupBy("shard"),
                    layout,
                    instructions,
                    n_partitions,
                )
            )
            stats_rdd = slabs_df.select("reports").rdd.map(
                lambda row: pickle.loads(row.reports)
            )
            totals = stats_rdd.treeReduce(merged)
            for problem_id in active:
                rare_stats = totals.get(
                    ("slabs", problem_id), _StepStats(0.0, 0.0, 0.0)
                )
                states[problem_id].advance(totals["head", problem_id], rare_stats)
            instructions.unpersist()
            slabs_df = slabs_df.where("slab >= 0").drop("reports")
    finally:
        shards_df.unpersist()
    if n_unconverged := sum(not state.best.converged for state in states):
        warnings.warn(
            f"{n_unconverged} fits reached their pass limit before converging",
            stacklevel=2,
        )
    extract_weights = partial(
        _extract_final_weights, layout, [state.order.move.kept for state in states]
    )
    weights_df = map_records(
        slabs_df, extract_weights, "code bigint, weights array<double>"
    )
    return [state.best for state in states], weights_df


def _init_weight_partitions(
    shards: GroupedData, layout: FeatureLayout, problems: Sequence[Problem]
) -> DataFrame:
    """Create zero-initialised slabs, each with a routing table of the codes every shard needs."""
    penalties = [(problem.ridge[0], problem.lasso) for problem in problems]

    def request_codes(blocks: pa.Table) -> pa.Table:
        shard = _Shard(blocks, layout)
        return shard.messages(
            {slab: shard.codes[indices] for slab, indices in shard.by_slab().items()}
        )

    def init_slab(requests: pa.Table) -> pa.Table:
        slab = requests["slab"][0].as_py()
        routes = {
            row["shard"]: pickle.loads(row["content"]) for row in requests.to_pylist()
        }
        zeros = np.zeros(len(layout.codes_in(slab)), np.float32)
        content = pickle.dumps(
            (routes, [_IterateHistory(*penalty, zeros) for penalty in penalties])
        )
        return pa.table({"slab": requests["slab"][:1], "content": [content]})

    requests_by_slab = shards.applyInArrow(request_codes, _MESSAGE_SCHEMA).groupBy(
        "slab"
    )
    return checkpoint_frame(
        requests_by_slab.applyInArrow(init_slab, "slab int, content binary")
    )


def _run_pass(
    slabs: DataFrame,
    shards: GroupedData,
    layout: FeatureLayout,
    instructions: Broadcast,
    n_partitions: int,
) -> DataFrame:
    """Run one pass and return the updated slabs with their statistics in ``reports``.

    Rows with a negative slab id carry partial sums for the head.
    """
    weights_df = map_records(
        slabs,
        lambda records: _emit_shard_weights(layout, instructions.value, records),
        _MESSAGE_SCHEMA,
    )
    cogrouped = shards.cogroup(
        weights_df.repartitionById(n_partitions, "shard").groupBy("shard")
    )
    derivatives_df = cogrouped.applyInArrow(
        lambda blocks, weights: _Shard(blocks, layout).answers(
            instructions.value, weights
        ),
        _MESSAGE_SCHEMA,
    )
    state_df = slabs.selectExpr(
        "slab", f"{_WEIGHT_PARTITION_MARKER} AS shard", "content"
    )
    combined_df = state_df.union(derivatives_df).repartitionById(n_partitions, "slab")
    sorted_df = combined_df.sortWithinPartitions("slab", "shard")
    return map_records(
        sorted_df,
        lambda records: _update_slabs(layout, instructions.value, records),
        _WEIGHT_PARTITION_SCHEMA,
    )


def _emit_shard_weights(
    layout: FeatureLayout,
    instructions: Mapping[int, _PassInstruction],
    slabs: Iterator[Record],
) -> Iterator[Record]:
    for slab in slabs:
        routes, histories = pickle.loads(slab["content"])
        points = np.array(
            [
                histories[problem_id].moved(instruction.move)
                for problem_id, instruction in instructions.items()
            ]
        )
        for shard, codes in routes.items():
            content = pickle.dumps(points[:, layout.slots(codes)])
            yield {"slab": slab["slab"], "shard": shard, "content": content}


class _DesignMatrix:
    """A subset of a shard's rows, built once and shared by all problems that train on it.

    Rows with the same common indicators share a ``pattern``, so the head's sums take one addition
    per row regardless of the number of text columns. Rare indicators are stored in coordinate form.
    """

    def __init__(self, shard: _Shard, row_indices: np.ndarray):
        self.y = shard.block.y.take(row_indices)
        self.pattern = shard.pattern.take(row_indices)
        self.dense = shard.dense.take(row_indices, axis=1)
        code_indices = shard.places.take(row_indices, axis=0)
        rare_indices = np.flatnonzero(
            code_indices >= np.searchsorted(shard.codes, shard.layout.common)
        )
        self.rare_rows = rare_indices // max(code_indices.shape[1], 1)
        self.rare_places = code_indices.take(rare_indices)
        self.rare_in_row = np.bincount(self.rare_rows).take(self.rare_rows)


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the same as ``np.unique`` with its inverse, but sort only the distinct values."""
    encoded = pa.array(values.ravel()).dictionary_encode()
    distinct, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return distinct, ranks.take(encoded.indices.to_numpy()).reshape(values.shape)


class _Shard:
    """The rows of a group of blocks, with their distinct ``codes`` and each value's index in them.

    ``patterns`` holds the distinct rows of codes, after mapping all rare codes to the first code
    outside the head.
    """

    def __init__(self, blocks: pa.Table, layout: FeatureLayout):
        self.number = blocks["shard"][0].as_py()
        self.layout = layout
        packed_blocks = sorted(
            zip(*(blocks[name].to_pylist() for name in Block._fields))
        )
        unpacked = [
            Block.unpacked(packed, regression=False) for packed in packed_blocks
        ]
        self.dense = np.ones(
            (len(layout.dense) + 1, sum(len(block.y) for block in unpacked))
        )
        np.concatenate(
            [block.x.T[layout.dense] for block in unpacked], axis=1, out=self.dense[:-1]
        )
        code_blocks = (
            block._replace(x=block.x.take(layout.coded, 1).astype(np.int64))
            for block in unpacked
        )
        self.block = Block(
            *map(np.concatenate, zip(*(block[:-1] for block in code_blocks))), {}
        )
        self.codes, self.places = _factorize(self.block.x)
        head_codes = np.minimum(self.block.x, layout.common)
        self.pattern = 0 * self.block.y
        for column in head_codes.T:
            _, self.pattern = _factorize(self.pattern * (layout.common + 1) + column)
        self.patterns = np.empty((self.pattern.max() + 1, len(layout.coded)), np.int64)
        self.patterns[self.pattern] = head_codes

    def by_slab(self) -> dict[int, np.ndarray]:
        """Group the indices of this shard's rare codes by slab."""
        rare_indices = np.flatnonzero(self.codes >= self.layout.common)
        slab_ids = (self.codes[rare_indices] - self.layout.common) % self.layout.slabs
        order = np.argsort(slab_ids, kind="stable")
        distinct_ids, starts = np.unique(slab_ids[order], return_index=True)
        return dict(
            zip(distinct_ids.tolist(), np.split(rare_indices[order], starts[1:]))
        )

    def messages(self, payloads: Mapping[int, object]) -> pa.Table:
        """Build one message row from this shard to each slab in ``payloads``."""
        id_columns = (
            pa.array(ids, pa.int32())
            for ids in ([*payloads], [self.number] * len(payloads))
        )
        content = pa.array(map(pickle.dumps, payloads.values()), pa.binary())
        return pa.table([*id_columns, content], ["slab", "shard", "content"])

    def answers(
        self, instructions: Mapping[int, _PassInstruction], weight_messages: pa.Table
    ) -> pa.Table:
        """Return messages with the derivatives for each slab's weights and the head's sums."""
        slab_indices = self.by_slab()
        common_indices = np.flatnonzero(self.codes < self.layout.common)
        heads = np.array([instruction.head for instruction in instructions.values()])
        weights = np.zeros((len(instructions), len(self.codes)))
        weights[:, common_indices] = heads[
            :, len(self.layout.dense) + 1 + self.codes[common_indices]
        ]
        for message in weight_messages.to_pylist():
            weights[:, slab_indices[message["slab"]]] = pickle.loads(message["content"])
        head_sums = {}
        derivatives = np.empty((len(instructions), 2, len(self.codes)))
        for fold in dict.fromkeys(
            instruction.problem.side for instruction in instructions.values()
        ):
            design_matrix = _DesignMatrix(self, fold.chosen(self.block))
            for i, (problem_id, instruction) in enumerate(instructions.items()):
                if instruction.problem.side is fold:
                    sums, derivatives[i] = self._measured(
                        instruction, weights[i], design_matrix
                    )
                    head_sums["head", problem_id] = sums
        slab_derivatives = {
            slab: derivatives[:, :, indices] for slab, indices in slab_indices.items()
        }
        return self.messages(slab_derivatives | {-1 - self.number // FAN_IN: head_sums})

    def _measured(
        self, order: _PassInstruction, weights: np.ndarray, rows: _DesignMatrix
    ) -> tuple[_HeadSums, np.ndarray]:
        loss = order.problem.loss
        n_common = self.layout.common
        n_dense = len(self.dense)
        scales = np.append(np.ones(n_dense - 1), loss.intercept_scale)
        scores = (
            np.append(order.head[n_dense:], 0)[self.patterns]
            .sum(axis=1)
            .take(rows.pattern)
        )
        scores += np.bincount(
            rows.rare_rows, weights.take(rows.rare_places), len(scores)
        )
        row_grad, row_hess = np.empty((2, len(scores)))
        total_loss = 0.0
        dense_grad = np.zeros(n_dense)
        gram = np.zeros((n_dense, n_dense))
        pattern_sums = np.zeros((n_dense + 1, len(self.patterns)))
        chunk_size = max(CHUNK_ROWS, len(self.patterns))
        for start in range(0, len(scores), chunk_size):
            chunk = slice(start, start + chunk_size)
            dense = rows.dense[:, chunk]
            costs = loss.costs.take(rows.y[chunk])
            margin = np.sign(costs) * (
                order.head[:n_dense] * scales @ dense + scores[chunk]
            )
            losses, slope, curvature = _loss_terms(loss.shape, margin)
            row_grad[chunk], row_hess[chunk] = -costs * slope, np.abs(costs) * curvature
            weighted_dense = dense * row_hess[chunk]
            total_loss += losses @ np.abs(costs)
            dense_grad += dense @ row_grad[chunk]
            gram += weighted_dense @ dense.T
            for total, terms in zip(pattern_sums, (row_grad[chunk], *weighted_dense)):
                total += np.bincount(rows.pattern[chunk], terms, len(total))

        common_sums = np.array(
            [_totals(self.patterns, sums, n_common + 1)[:-1] for sums in pattern_sums]
        )
        cross_hess = common_sums[1:] * scales[:, None]
        pair_indices = (
            column[:, None] * (n_common + 1) + self.patterns
            for column in self.patterns.T
        )
        common_hess = sum(
            _totals(indices, pattern_sums[-1], (n_common + 1) ** 2)
            for indices in pair_indices
        )
        common_hess = common_hess.reshape(n_common + 1, -1)[:-1, :-1]
        hessian = np.block(
            [[gram * np.outer(scales, scales), cross_hess], [cross_hess.T, common_hess]]
        )
        # A row's rare indicators update together, so scale curvature by their count to avoid overshoot.
        rare_terms = (
            row_grad.take(rows.rare_rows),
            row_hess.take(rows.rare_rows) * rows.rare_in_row,
        )
        code_derivatives = [
            np.bincount(rows.rare_places, terms, len(self.codes))
            for terms in rare_terms
        ]
        return _HeadSums(
            total_loss, np.append(dense_grad * scales, common_sums[0]), hessian
        ), np.array(code_derivatives)


def _loss_terms(
    shape: str, margin: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's loss, negated first derivative and second derivative in the margin."""
    if shape == LOGISTIC:
        exp_term = np.exp(-np.abs(margin))
        slope = np.maximum(exp_term, margin <= 0) / (1 + exp_term)
        return np.log1p(exp_term) - np.minimum(margin, 0), slope, slope * (1 - slope)
    slope = 2 * np.maximum(1 - margin, 0)
    return slope**2 / 4, slope, 2.0 * (slope > 0)


def _totals(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Scatter-add each row's value to all of that row's ``indices``."""
    return np.bincount(indices.ravel(), values.repeat(indices.shape[1]), size).astype(
        float
    )


def _update_slabs(
    layout: FeatureLayout,
    instructions: Mapping[int, _PassInstruction],
    records: Iterator[Record],
) -> Iterator[Record]:
    for slab, group in itertools.groupby(records, lambda record: record["slab"]):
        if slab < 0:
            head_sums = reduce(
                merged, (pickle.loads(record["content"]) for record in group)
            )
            yield {"slab": slab, "reports": pickle.dumps(head_sums)}
            continue
        routes, histories = pickle.loads(next(group)["content"])
        totals = np.zeros((len(instructions), 2, len(layout.codes_in(slab))))
        for record in group:
            totals[:, :, layout.slots(routes[record["shard"]])] += pickle.loads(
                record["content"]
            )
        stats = {
            ("slabs", problem_id): histories[problem_id].record(
                histories[problem_id].moved(instruction.move), *derivatives
            )
            for (problem_id, instruction), derivatives in zip(
                instructions.items(), totals
            )
        }
        content = pickle.dumps((routes, histories))
        yield {"slab": slab, "content": content, "reports": pickle.dumps(stats)}


def _extract_final_weights(
    layout: FeatureLayout, kept: list[bool], slabs: Iterator[Record]
) -> Iterator[Record]:
    for slab in slabs:
        _, histories = pickle.loads(slab["content"])
        best_points = np.array(
            [
                history.points[-1 if accepted else -2]
                for history, accepted in zip(histories, kept)
            ]
        )
        for code, weights in zip(
            layout.codes_in(slab["slab"]), best_points.T.astype(float)
        ):
            yield {"code": code, "weights": weights}
