"""Language identification from averaged subword embeddings.

Every text becomes the average of the embeddings of its hashed byte n-grams; a
linear softmax on that average gives the language. Embeddings and softmax are
fitted together by stochastic gradient descent on a bounded sample of labelled
texts. The probabilities are then calibrated on texts that the fit did not see,
which also sets the confidence below which a text is rejected.

Prediction folds both layers into one weight per n-gram and language, so a task
only counts n-grams and multiplies once per batch of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.llm import bytetext

BUCKETS = 4096
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a row per n-gram bucket and a column per language; ``threshold`` is the least confidence kept."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    threshold: float


#: Texts whose n-grams are counted at once, which bounds a worker's memory.
COUNTED = 256


def _ngram_buckets(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the 3 and of the 4 bytes that begin at each byte of one text, after lower-casing and with white space as one symbol.

    White space follows the text.
    """
    b = bytetext.LOWER[data].astype(np.uint32)
    b[bytetext.SPACE[data]] = 32
    accented = (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)  # capitals of Latin-1 in UTF-8
    b[1:][accented] += 0x20
    b = np.concatenate([b, np.full(3, 32, np.uint32)])
    three = b[:-3] | b[1:-2] << np.uint32(8) | b[2:-1] << np.uint32(16)
    four = three | b[3:] << np.uint32(24)
    shift = np.uint32(32 - (BUCKETS // 2).bit_length() + 1)
    half = np.uint32(BUCKETS // 2)
    return (three * np.uint32(0x9E3779B1)) >> shift, ((four * np.uint32(0x85EBCA6B)) >> shift) + half


def ngram_shares(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text, the share of its n-grams in each bucket; neighbouring texts do not matter."""
    out = np.zeros((len(offsets) - 1, BUCKETS), np.float32)
    for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        if b > a:
            out[i] = np.bincount(np.concatenate(_ngram_buckets(data[a:b])), minlength=BUCKETS) / (2 * (b - a))
    return out


def _counted(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of a batch with the n-gram shares of their texts."""
    for rows, data, offsets in bytetext.pieces(batch, column):
        for first in range(0, rows.num_rows, COUNTED):
            own = offsets[first : first + COUNTED + 1]
            yield rows.slice(first, COUNTED), ngram_shares(data[own[0] : own[-1]], own - own[0])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _descend(x: np.ndarray, y: np.ndarray, classes: int, dimensions: int, epochs: int, seed: int):
    """Fit embeddings and softmax by mini-batch gradient descent with a decaying step; classes weigh alike."""
    rng = np.random.default_rng(seed)
    embed = rng.normal(0, 0.1, (x.shape[1], dimensions)).astype(np.float32)
    out, bias = np.zeros((dimensions, classes), np.float32), np.zeros(classes, np.float32)
    weight = (len(y) / (classes * np.maximum(np.bincount(y, minlength=classes), 1)))[y].astype(np.float32)
    for epoch in range(epochs):
        step = 20.0 * (1 - epoch / epochs)
        for rows in np.array_split(rng.permutation(len(y)), max(1, len(y) // 32)):
            hidden = x[rows] @ embed
            error = _softmax(hidden @ out + bias)
            error[np.arange(len(rows)), y[rows]] -= 1
            error *= weight[rows, None] / len(rows)
            grad_embed = x[rows].T @ (error @ out.T)
            out -= step * 0.1 * (hidden.T @ error)
            bias -= 0.1 * error.sum(axis=0)
            embed -= step * grad_embed
    return embed @ out, bias


def fit(
    docs: DataFrame,
    *,
    max_rows: int = 4000,
    dimensions: int = 16,
    epochs: int = 15,
    rejected_share: float = 0.001,
    seed: int = 7,
) -> LanguageModel:
    """Fit on ``docs(doc_id, text, lang)``; rows without text or ``lang`` are left out.

    At most about ``max_rows`` rows are gathered, drawn by a hash of ``doc_id``
    with the same number for every language where there are enough. A fifth of
    them only calibrates. ``rejected_share`` is the share of rightly predicted
    calibration texts that the rejection threshold may cost.

    With no labelled text the model knows no language and predicts ``und``.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0, 0.0)
    languages = sorted(counts)
    shares = F.create_map(*[F.lit(v) for k in languages for v in (k, max_rows / len(languages) / counts[k])])
    draw = (F.xxhash64(F.lit(seed), "doc_id") % 1_000_000 + 1_000_000) / 2_000_000
    sample = known.where(draw < F.element_at(shares, F.col("lang"))).select("lang", "text")

    def shares_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in _counted(batch, "text"):
                packed = pa.array([r.tobytes() for r in x.astype(np.float16)], pa.binary())
                yield pa.RecordBatch.from_arrays([rows.column(0), packed], ["lang", "x"])

    rows = sorted((r["lang"], bytes(r["x"])) for r in sample.mapInArrow(shares_of, "lang string, x binary").collect())
    x = np.stack([np.frombuffer(r[1], np.float16) for r in rows]).astype(np.float32) if rows else np.zeros((0, BUCKETS), np.float32)
    y = np.array([languages.index(r[0]) for r in rows], np.int64)
    held = np.random.default_rng(seed).random(len(y)) < 0.2
    if not held.any() or held.all():
        held = np.zeros(len(y), bool)
    weights, bias = _descend(x[~held], y[~held], len(languages), dimensions, epochs, seed)
    check = held if held.any() else ~held
    logits = x[check] @ weights + bias
    temperature, threshold = _calibrate(logits, y[check], rejected_share)
    return LanguageModel(languages, weights, bias, temperature, threshold)


def _calibrate(logits: np.ndarray, y: np.ndarray, rejected_share: float) -> tuple[float, float]:
    """The temperature of least log loss, and the confidence that all but ``rejected_share`` of the right answers reach."""
    if not len(y):
        return 1.0, 0.0
    losses = {}
    for t in np.geomspace(0.05, 20, 60):
        p = _softmax(logits / t)[np.arange(len(y)), y]
        losses[float(t)] = -np.log(np.maximum(p, 1e-12)).mean()
    best = min(losses, key=losses.get)
    p = _softmax(logits / best)
    right = p.max(axis=1)[p.argmax(axis=1) == y]
    return best, float(np.quantile(right, rejected_share)) * 0.999 if len(right) else 0.0


def predict(
    docs: DataFrame,
    model: LanguageModel,
    keep: list[str],
    names: tuple[str, str, str] = ("lang_pred", "score", "accepted"),
) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``lang_pred``, ``score`` and ``accepted``, one row for each row.

    ``names`` renames the three where ``keep`` has such columns itself.

    ``score`` is the calibrated probability of the predicted language and
    ``accepted`` says that it reaches the model's threshold. A null text, or one
    without any letter, gets ``und``, score 0 and is not accepted. Empty tables
    give an empty result.
    """
    languages, weights, bias = model.languages, model.weights.astype(np.float32), model.bias
    temperature, threshold = model.temperature, model.threshold
    kind = pa.struct([("language", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())])

    # Only the answers come back from Python; the other columns stay where they are.
    @F.arrow_udf("language string, score double, accepted boolean")
    def label(texts: pa.Array, letters: pa.Array) -> pa.Array:
        found = [pa.array([], kind)]
        for rows, x in _counted(pa.RecordBatch.from_arrays([texts, letters], ["text", "letters"]), "text"):
            readable = rows.column(1).fill_null(False).to_numpy(zero_copy_only=False) & bool(languages)
            p = _softmax((x @ weights + bias) / temperature) if languages else np.zeros((len(x), 1))
            score = np.where(readable, p.max(axis=1), 0.0).astype(np.float64)
            names = [languages[i] if ok else UNKNOWN for i, ok in zip(p.argmax(axis=1), readable, strict=True)]
            columns = [pa.array(names, pa.string()), pa.array(score), pa.array(readable & (score >= threshold))]
            found.append(pa.StructArray.from_arrays(columns, fields=list(kind)))
        return pa.concat_arrays(found)

    answers = docs.select(*keep, label("text", has_letter(F.col("text"))).alias("_answer"))
    parts = [F.col(f"_answer.{part}").alias(name) for part, name in zip(("language", "score", "accepted"), names, strict=True)]
    return answers.select(*keep, *parts)


def has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")
