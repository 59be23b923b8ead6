"""Pack documents into training sequences of fixed length, best fit first, without conflicts inside a sequence.

A sequence (bin) should waste little room, should not hold two near copies of
one text, and should not be filled by a single source. Every bin carries the bits
of its duplicate clusters and of the sources that have used up their part of
it. A text has several cluster bits, each from the smallest of its word
shingles under another order, so texts with most shingles in common share a bit. Pieces are placed longest first into the fullest bin that has room; if the
bits rule that bin out, the search goes on to the next larger room until a bin
is compatible, and only then is a new one opened.

Documents are dealt at random over shards of bounded size that are packed side
by side. Only lengths and bits travel; the result says which characters of which
document go where.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.llm import bytetext
from corpusflow.llm.scratch import Scratch

#: A cluster or source is one bit of this many; two that share a bit are kept apart too, which is safe.
BITS = 1 << 15

#: Orders of the shingles. Of texts that share 80% of them, 1 pair in 400,000 has another smallest one in all.
ORDERS = bytetext.mix(np.arange(1, 9, dtype=np.uint64)) | np.uint64(1)


def cluster_bits(words: np.ndarray, width: int = 5) -> np.ndarray:
    """The bits of the clusters that a text with these word hashes is in; all texts without words are in one."""
    shingles = bytetext.shingles(words, width)
    smallest = [(shingles * order).min() for order in ORDERS] if len(shingles) else [0]
    return np.unique(bytetext.mix(np.array(smallest, np.uint64)) % np.uint64(BITS)).astype(np.int32)


def best_fit(sizes: list[int], clusters: list[list[int]], sources: list[int], capacity: int, source_room: int) -> list[int]:
    """The bin of each piece. Pieces should come longest first; none may be longer than ``capacity``.

    ``clusters`` lists the cluster bits of each piece. A bin takes one piece of each cluster, and a source no longer once its
    pieces there fill ``source_room``.
    """
    rooms: list[tuple[int, int]] = []  # (room left, bin), in order
    held: list[int] = []  # bits of the clusters in each bin
    full: list[int] = []  # bits of the sources that may add no more
    used: dict[tuple[int, int], int] = {}
    out = []
    for size, cluster, source in zip(sizes, clusters, sources, strict=True):
        cluster_bit, source_bit = sum(1 << bit for bit in cluster), 1 << source
        at = bisect_left(rooms, (size, -1))
        while at < len(rooms) and (held[rooms[at][1]] & cluster_bit or full[rooms[at][1]] & source_bit):
            at += 1
        if at < len(rooms):
            room, chosen = rooms.pop(at)
        else:
            room, chosen = capacity, len(held)
            held.append(0)
            full.append(0)
        held[chosen] |= cluster_bit
        used[chosen, source] = used.get((chosen, source), 0) + size
        if used[chosen, source] >= source_room:
            full[chosen] |= source_bit
        if room > size:
            insort(rooms, (room - size, chosen))
        out.append(chosen)
    return out


def pack(
    docs: DataFrame,
    *,
    capacity: int = 8192,
    source_share: float = 0.5,
    shard_rows: int = 2000,
    seed: int = 23,
    with_text: bool = False,
) -> DataFrame:
    """``(bin_id, position, doc_id, start, length)`` for every piece of ``docs(doc_id, text, source)``.

    Lengths are characters. A text longer than ``capacity`` is cut into pieces
    of that length and a rest; joining the pieces of a document by ``start``
    gives back its text. A bin takes one piece of a group of near copies, which
    share 80% of their shingles of five words. Of one source a bin takes no further piece once
    that fills ``source_share`` of it. Null and empty texts take no room and are in
    no bin. Rows with equal ids are packed separately. ``with_text`` adds the
    piece itself as a last column ``text``.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in bytetext.pieces(batch, "text"):
                words, at = bytetext.words(data, offsets)
                bits = [cluster_bits(words[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
                listed = pa.ListArray.from_arrays(np.cumsum([0, *map(len, bits)], dtype=np.int32), np.concatenate(bits))
                yield pa.RecordBatch.from_arrays([*rows.columns[:4], listed], ["doc_id", "text_id", "from_source", "size", "clusters"])

    text_id, size = F.xxhash64("text").alias("text_id"), F.length("text").cast("long").alias("size")
    texts = docs.select("doc_id", text_id, F.xxhash64("source").alias("from_source"), size, "text").where("size > 0")
    marked = texts.mapInArrow(mark, "doc_id bigint, text_id bigint, from_source bigint, size bigint, clusters array<int>")
    starts = F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(capacity).cast("long"))
    pieces = marked.select("*", F.explode(starts).alias("start"))
    pieces = pieces.withColumn("length", F.least(F.col("size") - F.col("start"), F.lit(capacity)).cast("long")).drop("size")
    pieces = Scratch(docs.sparkSession, "pack").save(pieces, "pieces")
    shards = max(1, -(-pieces.count() // shard_rows))
    # Copies that a mix made have equal ids and texts; the input partition sets them apart.
    place = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "clusters", "start", F.spark_partition_id()), F.lit(shards))
    room = max(1, int(capacity * source_share))

    def fill(key: tuple, shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["length", "doc_id", "start"], ascending=[False, True, True])
        sources = (shard["from_source"] % BITS).tolist()
        shard["bin_id"] = best_fit(shard["length"].tolist(), [c.tolist() for c in shard["clusters"]], sources, capacity, room)
        shard["position"] = shard.groupby("bin_id").cumcount()
        shard["bin_id"] += int(key[0]) << 32
        return shard[["bin_id", "position", "doc_id", "start", "length", "text_id"]]

    schema = "bin_id bigint, position bigint, doc_id bigint, start bigint, length bigint, text_id bigint"
    packed = pieces.withColumn("shard", place).groupBy("shard").applyInPandas(fill, schema)
    if not with_text:
        return packed.drop("text_id")
    # Each text is cut in one go, and copies of a document once.
    key, every = ["doc_id", "text_id", "start"], F.regexp_extract_all("text", F.lit(f"(?s).{{1,{capacity}}}"), F.lit(0))
    cut = texts.select("doc_id", "text_id", F.posexplode(every).alias("number", "text"))
    cut = cut.select("doc_id", "text_id", (F.col("number").cast("long") * capacity).alias("start"), "text").dropDuplicates(key)
    same = [packed[name].eqNullSafe(cut[name]) for name in key]
    return packed.join(cut, same).select(*[packed[name] for name in packed.columns if name != "text_id"], cut["text"])
