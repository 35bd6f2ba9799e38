"""Deferred fits, represented as aggregate requests plus a continuation that takes their results.

A learner never scans data itself. It returns a :class:`PendingWork`, and the caller computes the
requested aggregates. For a single table, :func:`complete` does this. Pending work is picklable, so
it can also be stored in a row and joined to its dataset; see ``learning.keyed``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice
from typing import TYPE_CHECKING, Any

from foldsmith.learning.blocks import Block
from foldsmith.learning.sides import AggregateRequest, RowBatch, Side, RowStack

if TYPE_CHECKING:
    from foldsmith.learning.table import TrainingTable

# A stack is flushed when its block count, feature bytes or cached bytes reach these limits.
MAX_STACK_BLOCKS = 16
MAX_STACK_BYTES = 16 << 20
MAX_STACK_CACHED_BYTES = 64 << 20

Statistic = Callable[[RowBatch, Any], Any]


@dataclass(frozen=True)
class PendingWork:
    """A suspended fit. ``resume`` takes one total per request and returns more work or a result."""

    requests: Sequence[AggregateRequest]
    resume: Callable[[Sequence[Any]], Any]


type Work[Result] = PendingWork | Result


def request_sum(
    statistic: Statistic,
    view: Side,
    argument: Any = None,
    size: int = 0,
    stacked: bool = False,
) -> PendingWork:
    """Request the sum of ``statistic(rows, argument)`` over the training rows.

    ``size`` is the size of the result in bytes.
    """
    return PendingWork(
        [AggregateRequest(view, (statistic, argument), size, stacked)], _unwrap_single
    )


def then(work: Work, function: Callable[[Any], Work]) -> Work:
    """Apply ``function`` to the result of ``work`` as soon as it is available."""
    if isinstance(work, PendingWork):
        return PendingWork(work.requests, partial(_resume_then, work.resume, function))
    return function(work)


def gather(works: Iterable[Work]) -> Work[list]:
    """Combine work items so that they share passes and resolve to a list of their results."""
    works = list(works)
    requests = [
        request
        for work in works
        if isinstance(work, PendingWork)
        for request in work.requests
    ]
    return PendingWork(requests, partial(_resume_all, works)) if requests else works


def complete(table: TrainingTable, works: Iterable[Work]) -> list:
    """Run ``works`` to completion on ``table``, in as many scans as the longest one needs."""
    work = gather(works)
    while isinstance(work, PendingWork):
        work = work.resume(table.totals(as_requested, work.requests))
    return work


def as_requested(rows: RowBatch, wanted: tuple[Statistic, Any]) -> Any:
    """Evaluate a request's ``(statistic, argument)`` pair on ``rows``."""
    statistic, argument = wanted
    return statistic(rows, argument)


def visits(
    blocks: Iterable[Block],
    requests: Sequence[AggregateRequest],
    held_out: bool = False,
) -> Iterator[tuple[int, RowBatch, Any]]:
    """Yield ``(request index, rows, argument)`` for each request and block, or stack of blocks.

    Requests on the same fold view share the row selection.
    """
    requests_by_view = defaultdict(lambda: ([], []))
    for index, request in enumerate(requests):
        requests_by_view[request.side][request.stacked].append(
            (index, request.argument)
        )
    any_stacked = any(request.stacked for request in requests)
    for stack in _iter_stacks(blocks) if any_stacked else ([block] for block in blocks):
        for view, (unstacked, stacked) in requests_by_view.items():
            batches = (
                rows for block in stack if len((rows := view.rows(block, held_out)).ids)
            )
            batches = RowStack(batches) if stacked else batches
            yield from (
                (index, rows, argument)
                for rows in batches
                for index, argument in unstacked
            )
            yield from (
                (index, batches, argument) for index, argument in stacked if batches
            )


def _iter_stacks(blocks: Iterable[Block]) -> Iterator[list[Block]]:
    """Group consecutive blocks into lists of bounded size. A non-``Block`` item ends its list."""
    stack = []
    for block in blocks:
        stack.append(block)
        if not isinstance(block, Block) or _is_stack_full(stack):
            yield stack
            stack = []
    if stack:
        yield stack


def _is_stack_full(stack: Sequence[Block]) -> bool:
    return (
        len(stack) >= MAX_STACK_BLOCKS
        or sum(block.x.nbytes for block in stack) >= MAX_STACK_BYTES
        or sum(x.nbytes for block in stack for x in block.kept.values())
        >= MAX_STACK_CACHED_BYTES
    )


def partial_sums(
    statistic: Statistic, batches: Iterable[tuple[int, RowBatch, Any]]
) -> dict[int, Any]:
    """Compute one task's partial aggregates by request index, omitting requests with no rows."""
    values = ({index: statistic(rows, argument)} for index, rows, argument in batches)
    return reduce(merged, values, {})


def merged(sums: dict[int, Any], more: dict[int, Any]) -> dict[int, Any]:
    """Merge the partial aggregates in ``more`` into ``sums`` in place and return ``sums``."""
    for index, value in more.items():
        sums[index] = sums[index] + value if index in sums else value
    return sums


def _unwrap_single(totals: Sequence[Any]) -> Any:
    (total,) = totals
    return total


def _resume_then(resume: Callable, function: Callable, totals: Sequence[Any]) -> Work:
    return then(resume(totals), function)


def _resume_all(works: list[Work], totals: Sequence[Any]) -> Work[list]:
    totals_iter = iter(totals)
    return gather(
        (
            work.resume([*islice(totals_iter, len(work.requests))])
            if isinstance(work, PendingWork)
            else work
        )
        for work in works
    )
