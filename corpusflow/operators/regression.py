"""Multinomial logistic regressions over one table of term counts, fitted side by side.

Every step is one Spark job for all regressions: each task adds up the losses and
the gradients of its rows, one more task per regression adds up those sums, and
a single gradient each reaches the driver, where L-BFGS picks the next points.
What is moved depends on the size of the models only, not on the number of rows.

Regressions may leave out a fold of the rows, and each may know its own terms and
classes. So the fits of a cross-validation read the same counts together.
"""

from __future__ import annotations

from collections.abc import Generator, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

#: Rows of a block at most.
CHUNK_ROWS = 2048

#: Former steps that L-BFGS remembers.
MEMORY = 10

#: The loss is compared with its mean over so many former steps.
STEADY_STEPS = 20

#: A step that promises less than this part of the loss is lost in the rounding of its sums.
LEAST_GAIN = 1e-7

#: Terms in more than this part of a block's rows are multiplied as a table, zeros included.
COMMON_SHARE = 1 / 32

#: Rows with more different terms than this are tables as a whole.
MANY_TERMS = 800

#: Number types of a block's arrays: fold, labels, common terms, their places and counts, layers by row, rare terms, layers by term.
_LAYERS = (np.int32, np.int32, np.float32)
_KINDS = (np.int64, np.int64, np.int32, np.int32, np.float32, *_LAYERS, np.int32, *_LAYERS)

#: Tasks round their sums to this part of 1, so that the total does not depend on the order of adding.
GRID = 2.0**-20

@dataclass(frozen=True)
class Problem:
    """One regression: the columns of its ``terms`` and ``classes`` in the shared counts, and what its rows are like.

    ``class_rows`` are the rows of each class, ``mean`` and ``deviation`` those of
    each term's count. Rows of the fold ``left_out`` take no part.
    """

    terms: np.ndarray
    classes: np.ndarray
    class_rows: np.ndarray
    mean: np.ndarray
    deviation: np.ndarray
    penalty: float = 0.0
    left_out: int | None = None

    def scale(self) -> np.ndarray:
        """By what counts are multiplied; terms that never vary are left out with 0."""
        return np.divide(1.0, self.deviation, out=np.zeros_like(self.deviation), where=self.deviation > 0)


Search = Generator[np.ndarray, tuple[float, np.ndarray], tuple[np.ndarray, list[float]]]


def minimise(start: np.ndarray, max_iter: int, tol: float) -> Search:
    """L-BFGS as a generator: it yields points, is sent their loss and gradient, and returns the best point and all losses."""
    x = start
    loss, gradient = yield x
    losses, steps = [loss], []
    while len(losses) <= max_iter and np.linalg.norm(gradient) > max(tol * abs(loss), 1e-8):
        direction = _direction(gradient, steps)
        slope = direction @ gradient
        if slope >= 0:
            steps, direction, slope = [], -gradient, -(gradient @ gradient)
        if -slope <= LEAST_GAIN * abs(loss):
            break
        length = 1.0 if steps else min(1.0, 1.0 / np.linalg.norm(gradient))
        for _ in range(10):
            new_loss, new_gradient = yield x + length * direction
            if new_loss <= loss + 1e-4 * length * slope:
                break
            bend = new_loss - loss - length * slope
            length *= min(max(-slope * length / (2 * bend), 0.1), 0.5) if np.isfinite(bend) else 0.1
        else:
            break  # no lower point in reach
        moved, turned = length * direction, new_gradient - gradient
        if moved @ turned > 1e-12 * (turned @ turned):
            steps = [*steps[-MEMORY + 1 :], (moved.astype(np.float32), turned.astype(np.float32))]
        x, loss, gradient = x + moved, new_loss, new_gradient
        losses.append(loss)
        if len(losses) > STEADY_STEPS and np.mean(losses[-STEADY_STEPS - 1 : -1]) - loss <= tol * losses[0]:
            break
    return x, losses


def _direction(gradient: np.ndarray, steps: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The downhill direction, bent by what ``steps`` (moves and changes of the gradient) tell about the curvature."""
    d, shares = -gradient, []
    for moved, turned in reversed(steps):
        shares.append((moved @ d) / (moved @ turned))
        d = d - shares[-1] * turned
    if steps:
        moved, turned = steps[-1]
        d = d * ((moved @ turned) / (turned @ turned))
    for (moved, turned), share in zip(steps, reversed(shares), strict=True):
        d = d + moved * (share - (turned @ d) / (moved @ turned))
    return d


def _layers(owner: np.ndarray, other: np.ndarray, count: np.ndarray) -> list[np.ndarray]:
    """The first entry of every owner, then the second of those that have one, and so on: ``[sizes, others, counts]``.

    Owners must be numbered by falling number of entries, so that each layer belongs to the first ones.
    """
    order = np.argsort(owner, kind="stable")
    owner = owner[order]
    depth = np.arange(len(owner)) - np.searchsorted(owner, owner)
    order = order[np.argsort(depth, kind="stable")]
    return [np.bincount(depth), other[order], count[order]]


def _add_layers(out: np.ndarray, table: np.ndarray, sizes: np.ndarray, others: np.ndarray, counts: np.ndarray) -> None:
    """Add to each owner's row of ``out`` the rows of ``table`` that its entries name, times their counts."""
    found, end = np.empty_like(out), 0
    for n in sizes:
        start, end = end, end + n
        part = table.take(others[start:end], axis=0, out=found[:n], mode="clip")
        part *= counts[start:end, None]
        out[:n] += part


def _block(fold: int, label: np.ndarray, row: np.ndarray, term: np.ndarray, count: np.ndarray, share: float) -> list[np.ndarray]:
    """Arrays of the kinds ``_KINDS`` for some rows: terms in more than ``share`` of them as a table, the others in layers."""
    held = np.bincount(term)
    common = np.flatnonzero(held > share * len(label))
    column = np.full(len(held), -1)
    column[common] = np.arange(len(common))
    rare = column[term] < 0
    by_size = np.argsort(-np.bincount(row[rare], minlength=len(label)), kind="stable")
    row = np.argsort(by_size)[row]
    place = row[~rare] * len(common) + column[term[~rare]]
    held[common] = 0
    rare_terms = np.argsort(-held, kind="stable")[: np.count_nonzero(held)]
    column[rare_terms] = np.arange(len(rare_terms))
    by_row = _layers(row[rare], term[rare], count[rare])
    by_term = _layers(column[term[rare]], row[rare], count[rare])
    return [np.array([fold]), label[by_size], common, place, count[~rare], *by_row, rare_terms, *by_term]


def blocks(rows: DataFrame) -> RDD:
    """The rows ``(label, indices, values)`` in blocks of arrays, as :func:`_block` makes them.

    A fourth column may hold the row's fold; rows of a fold should stand together.
    Rows with many terms get blocks of their own, which hold tables only.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, index, value = batch.columns[:3]
            folds = batch.column(3).to_numpy() if batch.num_columns > 3 else np.zeros(batch.num_rows, np.int64)
            ends, label = index.offsets.to_numpy(), label.to_numpy().astype(np.int64)
            ends, index, value = ends - ends[0], index.flatten().to_numpy(), value.flatten().to_numpy()
            sizes = np.diff(ends)
            for start, end in pairwise([0, *(np.flatnonzero(np.diff(folds)) + 1), batch.num_rows]):
                own = np.arange(start, end)
                for kind, share in ((sizes[own] <= MANY_TERMS, COMMON_SHARE), (sizes[own] > MANY_TERMS, 0.0)):
                    for at in range(0, np.count_nonzero(kind), CHUNK_ROWS):
                        some = own[kind][at : at + CHUNK_ROWS]
                        row = np.repeat(np.arange(len(some)), sizes[some])
                        entry = np.arange(len(row)) + np.repeat(ends[some] - np.cumsum(sizes[some]) + sizes[some], sizes[some])
                        arrays = zip(_block(folds[start], label[some], row, index[entry], value[entry], share), _KINDS, strict=True)
                        packed = [pa.array([x.astype(t).tobytes()], pa.binary()) for x, t in arrays]
                        yield pa.RecordBatch.from_arrays(packed, names)

    names = [f"part_{i}" for i in range(len(_KINDS))]
    packed = rows.mapInArrow(pack, ", ".join(f"{name} binary" for name in names)).rdd
    return packed.map(lambda own: tuple(np.frombuffer(x, t) for x, t in zip(own, _KINDS, strict=True)))


def _sum_up(
    data: RDD, shape: tuple[int, int], problems: dict[int, Problem], points: dict[int, tuple[np.ndarray, np.ndarray]]
) -> list[tuple[int, float, np.ndarray]]:
    """Number, loss and gradient ``(term or intercept, class)`` of each problem at its point, summed over its rows.

    ``shape`` is the number of shared terms and classes. The gradient is that by
    the coefficients of centred and scaled counts. It travels in half precision
    relative to the largest entry of its class, so it gets exact as it vanishes.
    """
    (terms, classes), at, models = shape, list(points), len(points)
    weights, intercepts = np.zeros((terms, models, classes), np.float32), np.full((models, classes), -np.inf)
    for m, i in enumerate(at):
        weights[problems[i].terms[:, None], m, problems[i].classes] = points[i][0]
        intercepts[m, problems[i].classes] = points[i][1]
    # Plain arrays, because executors may lack this library's classes.
    known = [(p.left_out, p.terms, p.classes, p.scale(), p.mean * p.scale()) for p in (problems[i] for i in at)]
    sent = data.context.broadcast((weights, intercepts, known))

    def own_sums(part: Iterator[tuple[np.ndarray, ...]]) -> Iterator[tuple[int, tuple[float, np.ndarray]]]:
        weights, intercepts, known = sent.value
        losses, gradient = np.zeros(models), np.zeros((terms + 1, models, classes))
        table = np.zeros(CHUNK_ROWS * terms, np.float32)
        for fold, members in groupby(part, lambda block: int(block[0][0])):
            of = [m for m, (left_out, *_) in enumerate(known) if left_out != fold]
            flat, start = weights[:, of].reshape(terms, -1), intercepts[of]
            found = np.zeros((terms + 1, flat.shape[1]))
            for _, label, common, place, count, *layers in members if of else ():
                n, (by_row, rare, by_term) = len(label), (layers[:3], layers[3], layers[4:])
                table[place] = count
                x = table[: n * len(common)].reshape(n, -1)
                margins = x @ flat[common]
                _add_layers(margins, flat, *by_row)
                margins = margins.astype(np.float64).reshape(n, len(of), classes) + start
                margins -= margins.max(2, keepdims=True)
                likely = np.exp(margins)
                total = likely.sum(2, keepdims=True)
                own = (np.arange(n), slice(None), label)
                losses[of] += (np.log(total[:, :, 0]) - margins[own]).sum(0)
                likely /= total
                likely[own] -= 1
                error = likely.reshape(n, -1)
                found[-1] += error.sum(0)
                error = error.astype(np.float32)
                found[common] += x.T @ error
                slopes = np.zeros((len(rare), error.shape[1]), np.float32)
                _add_layers(slopes, error, *by_term)
                found[rare] += slopes
                table[place] = 0
            gradient[:, of] += found.reshape(terms + 1, len(of), classes)
        for m, (_, own_terms, own_classes, *_) in enumerate(known):
            mine = gradient[np.append(own_terms, terms)[:, None], m, own_classes]
            yield m, (np.rint(losses[m] / GRID) * GRID, (np.rint(mine / GRID) * GRID).astype(np.float32))

    def all_sums(parts: Iterator[tuple[int, tuple[float, np.ndarray]]]) -> Iterator[tuple[np.ndarray, ...]]:
        sums: dict[int, list] = {}
        for m, (loss, gradient) in parts:
            total = sums.setdefault(m, [0.0, np.zeros(gradient.shape)])
            total[0] += loss
            total[1] += gradient
        for m, (loss, gradient) in sums.items():
            *_, scale, centre = sent.value[2][m]
            slope = gradient[:-1] * scale[:, None] - centre[:, None] * gradient[-1]
            largest = np.abs(slope).max(0, initial=1e-300)
            yield m, float(loss), gradient[-1], largest, (slope / largest).astype(np.float16)

    sums = data.mapPartitions(own_sums)
    if data.getNumPartitions() > 1:
        sums = sums.partitionBy(models, int)
    try:
        found = sums.mapPartitions(all_sums).collect()
    finally:
        sent.destroy()
    return [(at[m], loss, np.vstack([slope * largest, last])) for m, loss, last, largest, slope in found]


def fit_each(
    data: RDD, shape: tuple[int, int], problems: Sequence[Problem], *, max_iter: int, tol: float
) -> list[tuple[np.ndarray, np.ndarray, list[float]]]:
    """For each problem the coefficients ``(class, term)`` of the scaled counts, the intercepts and the losses.

    ``data`` has the :func:`blocks` and is read once a step, so it should be
    persisted; ``shape`` is the number of its terms and classes. Terms that never
    vary get coefficients of 0. The steps are taken on centred counts, which need fewer.
    """
    searches, places, found = [], {}, {}
    for i, p in enumerate(problems):
        start = np.zeros((len(p.terms) + 1, len(p.classes)))
        start[-1] = np.log(p.class_rows / p.class_rows.sum())
        searches.append(minimise(start.ravel(), max_iter, tol))
        places[i] = next(searches[i]).reshape(start.shape)

    def advance(step: tuple[int, float, np.ndarray]) -> None:
        i, loss, gradient = step
        p, n, own = problems[i], int(problems[i].class_rows.sum()), places[i][:-1]
        gradient /= n
        gradient[:-1] += p.penalty * own
        try:
            places[i] = searches[i].send((loss / n + p.penalty / 2 * float((own**2).sum()), gradient.ravel())).reshape(gradient.shape)
        except StopIteration as end:
            best, history = end.value
            best = best.reshape(gradient.shape)
            found[i] = (best[:-1].T, best[-1] - (p.mean * p.scale()) @ best[:-1], history)
            del places[i]

    with ThreadPoolExecutor(4) as pool:
        while places:
            points = {}
            for i, point in places.items():
                scale = problems[i].scale()
                points[i] = point[:-1] * scale[:, None], point[-1] - (problems[i].mean * scale) @ point[:-1]
            list(pool.map(advance, _sum_up(data, shape, dict(enumerate(problems)), points)))
    return [found[i] for i in range(len(problems))]


def fit(
    data: RDD, class_rows: Sequence[int], mean: np.ndarray, deviation: np.ndarray, penalties: Sequence[float],
    *, max_iter: int, tol: float,
) -> list[tuple[np.ndarray, np.ndarray, list[float]]]:
    """:func:`fit_each` for several L2 penalties over all rows, terms and classes."""
    shape = len(mean), len(class_rows)
    own = np.arange(shape[0]), np.arange(shape[1]), np.array(class_rows), mean, deviation
    return fit_each(data, shape, [Problem(*own, penalty) for penalty in penalties], max_iter=max_iter, tol=tol)
