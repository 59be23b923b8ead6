"""Remove passages of lines that other documents already have, by content-defined chunks.

From every line on, the shortest run of lines that is long enough to be a
passage is a chunk, and so is the shortest such run up to every line. Where a
chunk begins and ends depends on its own lines only, so the same passage has
the same chunks wherever it stands. They cover all of its lines: a line too
near the end to begin a chunk is in the one that ends with the passage. What
two documents share is therefore found from its first line to its last. A long
line is a chunk of its own as well.

Chunks travel as hashes. Only those whose hash occurs more than once are
read again and compared byte by byte, empty lines aside; where a hash stands
for different bytes, each of them is a passage of its own. The document with
the smallest id keeps the passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from corpusflow.llm import bytetext
from corpusflow.llm.scratch import Scratch


def candidate_spans(words: np.ndarray, *, min_words: int, long_line: int) -> tuple[np.ndarray, np.ndarray]:
    """First lines, and lines after the last, of the chunks among lines with these word counts."""
    n, at = len(words), np.arange(len(words) + 1)
    total = np.concatenate([[0], np.cumsum(words)])
    ends = np.maximum(at + 2, np.searchsorted(total, total + min_words))
    starts = np.minimum(at - 2, np.searchsorted(total, total - min_words, "right") - 1)
    onward, back, alone = ends <= n, starts >= 0, np.flatnonzero(words >= long_line)
    first, after = np.concatenate([at[onward], starts[back], alone]), np.concatenate([ends[onward], at[back], alone + 1])
    return np.divmod(np.unique(first * (n + 1) + after), n + 1)


def _spans(docs: DataFrame, **sizes: int) -> DataFrame:
    """``(doc_id, text_id, span, start, stop)`` for every candidate; ``start`` and ``stop`` count bytes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in bytetext.pieces(batch, "text"):
                starts, stops = bytetext.spans(data != 10, offsets)
                lines, at = bytetext.span_hashes(data, starts, stops), np.searchsorted(starts, offsets)
                first_words = bytetext.spans(~bytetext.SPACE[data], offsets)[0]
                words = np.searchsorted(first_words, stops) - np.searchsorted(first_words, starts)
                row, span, start, stop = [], [], [], []
                for i, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)):
                    p, q = (x + a for x in candidate_spans(words[a:b], **sizes))
                    if len(p):
                        code = np.concatenate([np.zeros(1, np.uint64), np.cumsum(lines[a:b] * bytetext.powers(b - a))])
                        code = (code[q - a] - code[p - a]) * bytetext.inverse_powers(b - a)[p - a]
                        row.append(np.full(len(p), i))
                        span.append(bytetext.mix(code + (q - p).astype(np.uint64)).view(np.int64))
                        start.append(starts[p] - offsets[i])
                        stop.append(stops[q - 1] - offsets[i])
                if row:
                    ids = [rows.column(k).take(pa.array(np.concatenate(row))) for k in (0, 1)]
                    spans = [pa.array(np.concatenate(x)) for x in (span, start, stop)]
                    yield pa.RecordBatch.from_arrays([*ids, *spans], ["doc_id", "text_id", "span", "start", "stop"])

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    return texts.mapInArrow(cut, "doc_id bigint, text_id bigint, span bigint, start bigint, stop bigint")


def _marks(marked: DataFrame) -> DataFrame:
    """``(doc_id, text_id, marks)`` of the texts with repeated spans; a mark is ``(start, stop, span, keeps)``."""
    mark = F.struct("start", "stop", "span", F.col("doc_id").eqNullSafe(F.col("keeper")).alias("keeps"))
    return marked.groupBy("doc_id", "text_id").agg(F.collect_set(mark).alias("marks"))


def _with_marks(docs: DataFrame, marks: DataFrame, how: str) -> DataFrame:
    """``docs`` with the column ``_marks`` of the same text under the same id."""
    marks = marks.select(F.col("doc_id").alias("_id"), F.col("text_id").alias("_text_id"), F.col("marks").alias("_marks"))
    same = docs.doc_id.eqNullSafe(marks["_id"]) & (F.xxhash64(docs.text) == marks["_text_id"])
    return docs.join(marks, same, how).drop("_id", "_text_id")


def drop_repeated_passages(
    docs: DataFrame, *, min_words: int = 10, long_line: int = 50, copy_share: float = 1.0
) -> DataFrame:
    """The rows of ``docs(doc_id, text, ...)`` without the passages that a smaller ``doc_id`` has, and ``removed_bytes``.

    A passage is any run of at least two lines and ``min_words`` words, or one
    line of at least ``long_line`` words. Inside one document the first
    occurrence stays. Lines are what ``\\n`` separates, and empty lines count for
    nothing; a removed passage goes with the line break after it.

    A text of which more than ``copy_share`` repeats elsewhere is a copy of a
    document rather than a document with copied passages, and stays whole; the
    default 1 treats it like any other, which may leave it empty. Null and empty
    texts stay as they are. Rows that agree in id and text count as one
    document. A column ``removed_bytes`` of the input is replaced.
    """
    scratch = Scratch(docs.sparkSession, "passages")
    docs = docs.drop("removed_bytes")
    spans = scratch.save(_spans(docs, min_words=min_words, long_line=long_line), "spans")
    repeated = spans.groupBy("span").agg(F.count("*").alias("n"), F.min("doc_id").alias("keeper")).where("n > 1")
    repeated = scratch.save(repeated.drop("n"), "repeated")
    marked = scratch.save(spans.join(repeated, "span"), "marked")

    # Byte comparison: where a hash stands for more than one text, equal bytes are grouped instead.
    marks = scratch.save(_marks(marked), "marks")
    texts = _with_marks(docs.select("doc_id", "text"), marks, "inner")
    read = texts.select("doc_id", F.xxhash64("text").alias("text_id"), "text", F.explode("_marks").alias("mark"))
    start, stop = F.col("mark.start").cast("int"), F.col("mark.stop").cast("int")
    piece = F.substring(F.encode("text", "UTF-8"), start + 1, stop - start).cast("string")
    piece = F.regexp_replace(piece, "\n{2,}", "\n")
    read = read.select("doc_id", "text_id", "mark.span", "mark.start", "mark.stop", piece.alias("piece"))
    pieces = read.select("span", "piece").distinct()
    differing = scratch.save(pieces.groupBy("span").count().where("count > 1").select("span"), "differing")
    if not differing.isEmpty():
        apart = scratch.save(read.join(differing, "span", "left_semi").distinct(), "apart")
        kinds = apart.groupBy("span", "piece").agg(F.count("*").alias("n"), F.min("doc_id").alias("keeper")).where("n > 1")
        kinds = scratch.save(kinds.withColumn("kind", F.monotonically_increasing_id()).drop("n"), "kinds")
        apart = apart.join(kinds, ["span", "piece"]).withColumn("span", F.col("kind")).select(*marked.columns)
        marks = scratch.save(_marks(marked.join(differing, "span", "left_anti").unionByName(apart)), "marks")

    schema = StructType([*docs.schema.fields, StructField("removed_bytes", LongType())])
    names, text_at = schema.names, docs.columns.index("text")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = batch.column(text_at).to_pylist(), [0] * batch.num_rows
            for i, own in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                if own:
                    whole = texts[i].encode()
                    rest = without(whole, [tuple(m.values()) for m in own])
                    if len(whole) - len(rest) <= copy_share * len(whole):
                        texts[i], removed[i] = rest.decode(), len(whole) - len(rest)
            columns = [pa.array(texts, batch.column(k).type) if k == text_at else batch.column(k) for k in range(len(names) - 1)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, pa.int64())], names)

    return _with_marks(docs, marks, "left").mapInArrow(remove, schema)


def without(text: bytes, marks: list[tuple[int, int, int, bool]]) -> bytes:
    """``text`` without the marked parts ``(start, stop, span, keeps)``; where ``keeps`` holds, the first of a span stays."""
    kept_to: dict[int, int] = {}
    out, at = [], 0
    for start, stop, span, keeps in sorted(marks):
        if keeps and start < kept_to.setdefault(span, stop):
            continue
        stop += text[stop : stop + 1] == b"\n"
        out.append(text[at : max(at, start)])
        at = max(at, stop)
    return b"".join([*out, text[at:]])
