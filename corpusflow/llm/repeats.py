"""Find stretches of text that repeat themselves over and over, and keep each repeated part once.

Such a stretch (a run) is a sequence of words that equals itself when moved on
by its period, and that no word before or after it prolongs. An enhanced suffix
array of the words finds all of them. Where neighbouring suffixes part after
``d`` words, the suffixes of the smaller side are tried: if the suffix ``d``
words on, or back, lies on the other side, the two of them begin a square of
period ``d`` that cannot move on to the right. Every run ends with one such
square. Moving it left word by word as long as it stays a square (a rotation)
gives the run's first word; a multiple of the period leads to the same run and
is dropped.

All documents of a batch share one array, in which words of different
documents are never equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.llm import bytetext

#: Suffixes that are tried at once, which bounds a worker's memory.
TRIED = 1 << 21


def rank_levels(codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array of all texts, and ranks of their suffixes by the first 1, 2, 4, ... words.

    Text ``i`` has the words ``codes[offsets[i]:offsets[i + 1]]``. Two suffixes have equal ranks where
    those words are equal; the last ranks are all different.
    """
    n = len(codes)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    stop = offsets[1:][text]
    key = text * (int(codes.max()) + 1) + codes
    order = np.argsort(key, kind="stable")
    slots, key = np.arange(n), key[order]
    ranks, levels, step = np.empty(n, np.int64), [], 1
    while True:
        begins = np.flatnonzero(np.diff(key, prepend=-1))
        ranks = ranks.copy()
        ranks[order[slots]] = np.repeat(slots[begins], np.diff(begins, append=len(slots)))
        levels.append(ranks)
        # Only suffixes that equal another one are sorted again, by the rank of what follows.
        alone = np.diff(begins, append=len(slots)) == 1
        open_ = np.repeat(~alone, np.diff(begins, append=len(slots)))
        slots = slots[open_]
        if not len(slots):
            return order, levels
        suffix = order[slots]
        following = np.where(suffix + step < stop[suffix], ranks[np.minimum(suffix + step, n - 1)], -1)
        key = ranks[suffix] * (n + 1) + following + 1
        by_key = np.argsort(key, kind="stable")
        order[slots], key = suffix[by_key], key[by_key]
        step *= 2


def common_words(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, *, back: bool = False) -> np.ndarray:
    """How many words agree from the positions ``a`` and ``b`` on, or before them."""
    n, length = len(levels[0]), np.zeros(len(a), np.int64)
    for k in range(len(levels) - 2, -1, -1):
        x, y = (p - length - (1 << k) if back else p + length for p in (a, b))
        inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < n)
        length += (inside & (levels[k][x * inside] == levels[k][y * inside])) * (1 << k)
    return length


def _sides(depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each border between neighbouring suffixes, the borders at which its left and its right side end.

    A side reaches as far as the suffixes share ``depths`` words; on the left, borders of equal depth end it.
    """
    left, right = [0] * len(depths), [len(depths)] * len(depths)
    stack = [-1]
    values = [*depths.tolist(), -1]
    for at in range(len(depths)):
        depth = values[at]
        while values[stack[-1]] > depth:
            right[stack.pop()] = at
        left[at] = stack[-1]
        stack.append(at)
    return np.array(left, np.int64), np.array(right, np.int64)


def find_runs(codes: np.ndarray, offsets: np.ndarray, *, min_words: int, min_times: int) -> np.ndarray:
    """Rows ``(start, stop, period)`` of all runs, in order; see :func:`collapse_repeats` for the arguments."""
    if not len(codes):
        return np.zeros((0, 3), np.int64)
    order, levels = rank_levels(codes, offsets)
    place = levels[-1]
    depths = np.zeros(len(codes) - 1, np.int64)
    equal = np.flatnonzero(levels[0][order[:-1]] == levels[0][order[1:]])
    depths[equal] = common_words(levels, order[equal], order[equal + 1])
    left, right = _sides(depths)
    borders = np.flatnonzero(depths)
    # Suffixes left + 1 to border are on one side, border + 1 to right on the other.
    left, right, depths = left[borders], right[borders], depths[borders]
    small_left = borders - left <= right - borders
    first, last = np.where(small_left, left + 1, borders + 1), np.where(small_left, borders, right)
    low, high = np.where(small_left, borders + 1, left + 1), np.where(small_left, right, borders)
    sizes, squares = last - first + 1, []
    total = np.cumsum(sizes)
    parts = np.searchsorted(total, np.arange(0, int(total[-1]) if len(total) else 0, TRIED)).tolist()
    for a, b in zip(parts, [*parts[1:], len(borders)], strict=True):
        own = np.repeat(np.arange(a, b), sizes[a:b])
        slot = first[own] + np.arange(len(own)) - np.repeat(np.cumsum(sizes[a:b]) - sizes[a:b], sizes[a:b])
        for way in (1, -1):
            other = order[slot] + way * depths[own]
            inside = (other >= 0) & (other < len(codes))
            other_place = place[other * inside]
            met = inside & (other_place >= low[own]) & (other_place <= high[own])
            squares.append(np.stack([np.minimum(other, order[slot])[met], depths[own][met]]))
    start, period = np.concatenate(squares, axis=1) if squares else np.zeros((2, 0), np.int64)
    stop = start + 2 * period
    start = start - common_words(levels, start, start + period, back=True)
    long_enough = stop - start >= np.maximum(min_words, min_times * period)
    runs = np.stack([start, stop, period], axis=1)[long_enough]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    again = np.zeros(len(runs), bool)
    again[1:] = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)  # a multiple of the smallest period
    runs = runs[~again]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_repeats(docs: DataFrame, *, min_words: int = 6, min_times: int = 4) -> DataFrame:
    """``(doc_id, text, runs)`` for every row of ``docs(doc_id, text)``: each run is cut down to its first period.

    A run has at least ``min_words`` words and ``min_times`` times its smallest
    period, which is two or more. ``runs`` lists ``(start, length, period)`` in words, by start
    and period. Words are what ASCII white space separates; in ``text`` they
    are joined by one space. Null and empty texts become empty texts without
    runs. Rows with equal ids are separate documents; other columns are
    ignored, and an empty table gives an empty result.
    """
    run_type = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, _ in bytetext.pieces(batch, "text"):
                texts = [(text or "").encode().split() for text in rows.column(1).to_pylist()]
                words = [word for text in texts for word in text]
                offsets = np.cumsum([0, *map(len, texts)])
                codes = pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
                runs = find_runs(codes, offsets, min_words=min_words, min_times=min_times)
                found: list[list[dict[str, int]]] = [[] for _ in texts]
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
                np.add.at(edges, runs[:, 1], -1)
                dropped = np.cumsum(edges) > 0
                owner = np.searchsorted(offsets, runs[:, 0], "right") - 1
                for i, (start, stop, period) in zip(owner.tolist(), runs.tolist(), strict=True):
                    found[i].append({"start": start - int(offsets[i]), "length": stop - start, "period": period})
                for i in set(owner.tolist()):
                    gone = dropped[offsets[i] : offsets[i + 1]].tolist()
                    texts[i] = [word for word, drop in zip(texts[i], gone, strict=True) if not drop]
                kept = pa.array([b" ".join(text).decode() for text in texts], pa.string())
                yield pa.RecordBatch.from_arrays([rows.column(0), kept, pa.array(found, pa.list_(run_type))], ["doc_id", "text", "runs"])

    schema = "doc_id bigint, text string, runs array<struct<start: bigint, length: bigint, period: bigint>>"
    return docs.select("doc_id", "text").mapInArrow(collapse, schema)


def summarize_repeats(collapsed: DataFrame) -> DataFrame:
    """One line on each document of :func:`collapse_repeats`, small enough to compare two versions of a corpus.

    ``n_runs``; ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths of length by
    period) of the run that repeats itself most often, the first one of several, null without any; and
    SHA-256 digests of all runs, a line ``start,length,period`` each, and of the collapsed text.
    """
    # Fractions are compared by cross products, which are exact.
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.col("most")
    return collapsed.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[best[name].alias(name) for name in ("start", "length", "period")],
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
