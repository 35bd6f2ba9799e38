"""Lazy views of train/test splits, which tasks use to select a model's rows from any block."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Any, NamedTuple

import numpy as np

from foldsmith.functions.matrices import safe_divide
from foldsmith.learning.blocks import Block
from foldsmith.learning.fitted import FeatureMap, apply_feature_maps

# Row weights are rounded to binary fixed point so that their sums are exact in any order. The scale
# allows WEIGHT_SUM_BITS for a sum, but always keeps at least LEAST_WEIGHT_BITS fractional bits.
WEIGHT_SUM_BITS, LEAST_WEIGHT_BITS = 50, 20


class RowBatch(NamedTuple):
    """The rows of a block selected for one model. ``y`` holds class indices or target values."""

    ids: np.ndarray
    x: np.ndarray
    y: np.ndarray
    weight: np.ndarray


class RowStack(list[RowBatch]):
    """Row batches from several blocks for a single fold view."""

    @cached_property
    def joined(self) -> RowBatch:
        """All batches concatenated into one, with features in column-major order."""
        ids, x, y, weight = zip(*self)
        columns = np.empty((x[0].shape[1], sum(map(len, ids))), np.result_type(*x))
        np.concatenate([batch_x.T for batch_x in x], axis=1, out=columns)
        return RowBatch(
            np.concatenate(ids), columns.T, np.concatenate(y), np.concatenate(weight)
        )

    @cached_property
    def unweighted(self) -> bool:
        """Whether all row weights are 1."""
        return all((batch.weight == 1).all() for batch in self)


@dataclass(frozen=True)
class Weighting:
    """Row weights with a mean of 1, expressed as the sum of two optional log-weight terms.

    ``carried`` is the index of a log-weight column cached in the block. ``change`` computes the
    other term from the label and the output of the view's first ``maps`` feature transforms.
    """

    maps: int
    carried: int | None = None
    change: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None


class PicklableCache(dict):
    """A dictionary that is safe to pickle while concurrent fits add entries."""

    def __reduce__(self) -> tuple:
        return PicklableCache, (self.copy(),)


@dataclass(frozen=True, eq=False)
class Side:
    """One train/test split, defined by its held-out fold, feature transforms and row weights.

    ``class_rows`` is the training row count for each class in the table. ``memo`` caches feature
    summaries, such as bin edges, that remain valid when only the weights change. A table may cache
    the transformed training features in its blocks under the key ``kept_as``.
    """

    folds: int
    rep: int
    fold: int
    classes: tuple | None
    class_rows: np.ndarray
    held_out_rows: np.ndarray
    names: tuple[str, ...]
    seed: int
    maps: tuple[FeatureMap, ...] = ()
    weighting: Weighting | None = None
    memo: PicklableCache = field(default_factory=PicklableCache)
    kept_as: str | None = None

    @property
    def train_rows(self) -> int:
        """The number of training rows."""
        return int(self.class_rows.sum())

    @property
    def test_rows(self) -> int:
        """The number of held-out rows."""
        return int(self.held_out_rows.sum())

    @property
    def width(self) -> int:
        """The number of features after all feature transforms."""
        return len(self.names)

    @property
    def labels(self) -> np.ndarray:
        """The indices of the classes present in the training rows."""
        return np.flatnonzero(self.class_rows)

    def class_weights(self, class_weight: str | dict | None) -> np.ndarray:
        """Return one weight per class.

        Weights default to 1. ``balanced`` gives every class the same total weight, and a
        dictionary sets weights by label.
        """
        if class_weight == "balanced":
            return safe_divide(self.train_rows, len(self.labels) * self.class_rows)
        return np.array(
            [(class_weight or {}).get(label, 1.0) for label in self.classes]
        )

    def then(self, feature_map: FeatureMap, cache_key: str | None = None) -> Side:
        """Return a copy of this view with ``feature_map`` appended to its feature transforms."""
        names = feature_map.names(self.names)
        maps = (*self.maps, feature_map)
        return replace(
            self, maps=maps, names=names, memo=PicklableCache(), kept_as=cache_key
        )

    def weighted(
        self,
        seed: int,
        weight_index: int | None = None,
        log_weight_fn: Callable | None = None,
    ) -> Side:
        """Return a copy of this view with a :class:`Weighting` based on its current features."""
        return replace(
            self,
            weighting=Weighting(len(self.maps), weight_index, log_weight_fn),
            seed=seed,
        )

    def chosen(self, block: Block, held_out: bool = False) -> np.ndarray:
        """Return the indices of a block's training rows, or of its test rows if ``held_out``."""
        in_fold = block.positions[:, self.rep - 1] % self.folds + 1 == self.fold
        return np.flatnonzero(in_fold == held_out)

    def log_weights(self, block: Block, indices: np.ndarray) -> np.ndarray:
        """Return the log weights of the training rows at ``indices``."""
        weighting = self.weighting
        log_weights = np.zeros(len(indices))
        if weighting.carried is not None:
            log_weights += block.carried[indices, weighting.carried]
        if weighting.change and len(indices):
            x = (
                block.kept.get(self.kept_as)
                if weighting.maps == len(self.maps)
                else None
            )
            if x is None:
                x = apply_feature_maps(
                    self.maps[: weighting.maps], block.x.take(indices, axis=0)
                )
            log_weights += weighting.change(x, block.y[indices])
        return log_weights

    def rows(self, block: Block, held_out: bool = False) -> RowBatch:
        """Return a block's training rows, or its test rows if ``held_out``."""
        indices = self.chosen(block, held_out)
        weight = np.ones(len(indices))
        if self.weighting and not held_out:
            scale = 2.0 ** max(
                WEIGHT_SUM_BITS - self.train_rows.bit_length(), LEAST_WEIGHT_BITS
            )
            weight = np.rint(np.exp(self.log_weights(block, indices)) * scale) / scale
        x = None if held_out else block.kept.get(self.kept_as)
        if x is None:
            x = apply_feature_maps(self.maps, block.x.take(indices, axis=0))
        return RowBatch(self.ids(block, indices), x, block.y[indices], weight)

    def ids(self, block: Block, indices: np.ndarray) -> np.ndarray:
        """Return the IDs of the rows at ``indices``."""
        return block.ids[indices]


class IndexedFoldView(Side):
    """A view that identifies held-out rows by their zero-based index within the whole fold."""

    def ids(self, block: Block, indices: np.ndarray) -> np.ndarray:
        class_offsets = np.cumsum(self.held_out_rows) - self.held_out_rows
        index_in_class = block.positions[indices, self.rep - 1] // self.folds
        return class_offsets[block.y[indices]] + index_in_class


class AggregateRequest(NamedTuple):
    """One aggregation in a pass: its fold view, argument and estimated result size in bytes.

    If ``stacked`` is set, the statistic receives a :class:`RowStack` instead of one block's rows.
    """

    side: Side
    argument: Any = None
    size: int = 0
    stacked: bool = False


def derive_seed(*parts: int) -> int:
    """Derive a deterministic seed by hashing a sequence of integers."""
    return int(
        np.random.SeedSequence([part % 2**64 for part in parts]).generate_state(1)[0]
    )
