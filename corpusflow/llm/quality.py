"""A quality score from text statistics: random features, ridge regression and isotonic calibration.

Each text is reduced to a handful of statistics once. Random Fourier features
turn them into inputs for which a linear model acts like a Gaussian kernel, so
the fit is a ridge regression: every partition sums its part of the normal
equations, Spark adds the parts up row by row, and only the final matrix of
fixed size reaches the driver. Raw scores are then calibrated with an isotonic
fit on labelled rows that the regression did not see.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.llm import bytetext

#: Kinds of bytes whose shares are statistics, in the order of their numbers.
KINDS = ["lower", "upper", "digit", "space", "line", "stop", "comma", "shout", "bar", "symbol", "accent", "control"]
STATISTICS = [*(f"{k}_share" for k in KINDS), "log_bytes", "word_length", "word_spread", "distinct_words",
              "top_word", "distinct_lines", "line_words", "word_pairs"]


def _kinds() -> np.ndarray:
    kind = np.full(256, KINDS.index("control"), np.uint8)
    kind[33:127] = KINDS.index("symbol")
    kind[128:] = KINDS.index("accent")
    for name, characters in {
        "lower": "abcdefghijklmnopqrstuvwxyz",
        "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        "digit": "0123456789",
        "space": " \t",
        "line": "\n\r",
        "stop": ".",
        "comma": ",;:'-\"()",
        "shout": "!?",
        "bar": "|",
    }.items():
        kind[[ord(c) for c in characters]] = KINDS.index(name)
    return kind


KIND = _kinds()


def _describe(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; all but the length are 0 for an empty one."""
    lower, kinds = bytetext.LOWER[data], KIND[data]
    starts, ends = bytetext.spans(~bytetext.SPACE[data], offsets)
    words, at = bytetext.span_hashes(lower, starts, ends), np.searchsorted(starts, offsets)
    lengths = (ends - starts).astype(np.float64)
    line_starts, line_ends = bytetext.spans(data != 10, offsets)
    lines, line_at = bytetext.span_hashes(lower, line_starts, line_ends), np.searchsorted(line_starts, offsets)
    out = np.zeros((len(offsets) - 1, len(STATISTICS)))
    for i, row in enumerate(out):
        size, n, m = offsets[i + 1] - offsets[i], at[i + 1] - at[i], line_at[i + 1] - line_at[i]
        row[len(KINDS)] = np.log1p(size)
        if not n:
            continue
        row[: len(KINDS)] = np.bincount(kinds[offsets[i] : offsets[i + 1]], minlength=len(KINDS)) / size
        own = words[at[i] : at[i + 1]]
        counts = np.unique(own, return_counts=True)[1]
        pairs = len(np.unique(own[1:] * np.uint64(31) + own[:-1])) / (n - 1) if n > 1 else 1.0
        own_lengths = lengths[at[i] : at[i + 1]]
        row[len(KINDS) + 1 :] = (
            np.log(own_lengths.mean()), np.log1p(own_lengths.std()), len(counts) / n, counts.max() / n,
            len(np.unique(lines[line_at[i] : line_at[i + 1]])) / m, np.log(n / m), pairs,
        )
    return out


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the columns of ``STATISTICS`` for every row of ``docs(doc_id, text)``; null texts count as empty."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in bytetext.pieces(batch, "text"):
                columns = [pa.array(c) for c in _describe(data, offsets).T]
                yield pa.RecordBatch.from_arrays([rows.column(0), *columns], ["doc_id", *STATISTICS])

    schema = "doc_id bigint, " + ", ".join(f"{c} double" for c in STATISTICS)
    return docs.select("doc_id", "text").mapInArrow(describe, schema)


@dataclass(frozen=True)
class QualityModel:
    """Standardisation, random features, ridge weights, and the calibration curve as points of a rising line."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        x = np.clip((statistics - self.centre) / self.scale, -6, 6)
        waves = np.cos(x @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(x), 1))])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.features(statistics) @ self.weights, self.raw, self.calibrated)


def rising_fit(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` in weighted squares (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for v, w in zip(values, weights, strict=True):
        blocks.append([v, w, 1])
        while len(blocks) > 1 and blocks[-2][0] > blocks[-1][0]:
            v2, w2, n2 = blocks.pop()
            v1, w1, n1 = blocks.pop()
            blocks.append([(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, n1 + n2])
    return np.concatenate([np.full(n, v) for v, _, n in blocks]) if blocks else np.zeros(0)


def fit(labelled: DataFrame, *, features: int = 256, width: float = 4.0, ridge: float = 1e-4, seed: int = 11) -> QualityModel:
    """Fit on ``labelled(doc_id, STATISTICS..., quality)`` with quality 0 or 1.

    A quarter of the rows, chosen by a hash of ``doc_id``, only calibrates.
    ``width`` is the width of the Gaussian kernel in standard deviations.
    Without labelled rows every text scores 0.5.
    """
    usable = labelled.where("quality in (0, 1) and doc_id is not null")
    calibrates = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(4)) == 0
    moments = usable.agg(*[F.avg(c) for c in STATISTICS], *[F.stddev_pop(c) for c in STATISTICS]).first()
    moments = np.array([0.0 if v is None else v for v in moments])
    centre, scale = moments[: len(STATISTICS)], np.maximum(moments[len(STATISTICS) :], 1e-3)
    rng = np.random.default_rng(seed)
    directions = rng.normal(0, 1 / width, (len(STATISTICS), features))
    blank = np.zeros(features + 1)
    model = QualityModel(centre, scale, directions, rng.uniform(0, 2 * np.pi, features), blank, np.zeros(1), np.full(1, 0.5))
    size = features + 1

    def partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size + 1))
        for b in batches:
            x = model.features(b[STATISTICS].to_numpy(np.float64))
            total += x.T @ np.column_stack([x, b["quality"].to_numpy(np.float64)])
        yield pd.DataFrame({"line": np.arange(size), "sums": [r.tobytes() for r in total]})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(p) for p in parts["sums"])
        return pd.DataFrame({"line": parts["line"].iloc[:1], "sums": [total.tobytes()]})

    schema = "line bigint, sums binary"
    sums = usable.where(~calibrates).mapInPandas(partial_sums, schema).groupBy("line").applyInPandas(add, schema).collect()
    if not sums:
        return model
    equations = np.stack([np.frombuffer(bytes(r["sums"])) for r in sorted(sums, key=lambda r: r["line"])])
    gram, target = equations[:, :-1], equations[:, -1]
    weights = np.linalg.solve(gram + (ridge * gram[-1, -1] + 1e-9) * np.eye(size), target)
    ridge_only = QualityModel(centre, scale, directions, model.phases, weights, np.array([-9.0, 9.0]), np.array([-9.0, 9.0]))
    bins = scored(usable.where(calibrates), ridge_only, "quality").select(F.round("score", 2).alias("bin"), "quality")
    bins = sorted(bins.groupBy("bin").agg(F.avg("quality"), F.count("*")).collect())
    if not bins:
        return model
    raw, share, count = np.array(bins, np.float64).T
    return QualityModel(centre, scale, directions, model.phases, weights, raw, np.clip(rising_fit(share, count), 0, 1))


def scored(statistics: DataFrame, model: QualityModel, *keep: str) -> DataFrame:
    """``doc_id``, the columns ``keep`` and ``score`` for every row of statistics."""

    @F.pandas_udf("double")
    def score(*columns: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.column_stack(columns)))

    return statistics.select("doc_id", *keep, score(*STATISTICS).alias("score"))
