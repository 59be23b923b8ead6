"""Groups of documents whose word shingles overlap, by a join of parity sketches.

A document is the set of its distinct shingles. Its sketch has a number of
blocks; every shingle falls into one and is XORed into it. A shingle that only
one of two documents has changes one block, so the number of blocks in which
two sketches differ never exceeds the size of the symmetric difference. Similar
documents of about the same size have a small symmetric difference: with more
blocks than that, some block must be equal. Documents that share a block are
compared in full, so the sketches only ever save work and lose no link.

Blocks that hold few shingles say little. Each sketch therefore has a third
more blocks than needed and leaves out as many of its emptiest ones. Two
similar documents still share a block that neither leaves out, because equal
blocks hold equally many shingles.

Thousands of near copies share most blocks, and comparing all their pairs would
grow with the square of the group. Only the groups are asked for, so each round
compares the members of a block with a pivot and a neighbour, and later rounds only look at
blocks whose members are still apart. A last round compares what is left, each
stray member with those of other groups, and so finds every link that matters.
Texts from one template fill a block with strays that are all alike but not
alike enough. There, two sets are only compared if they share one of their
rarest shingles, which similar sets always do.
A short sketch of fixed size, whose Hamming distance is a lower bound in the
same way, turns away most pairs before their shingles are read. Long texts that
share a passage fill it up, so a second sketch that grows with the text follows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.llm import bytetext
from corpusflow.llm.components import connected_components
from corpusflow.llm.scratch import Scratch

_LARGEST = 1 << 40


def _bands(step: float = 1.5) -> np.ndarray:
    edges = [1]
    while edges[-1] < _LARGEST:
        edges.append(max(edges[-1] + 1, int(edges[-1] * step)))
    return np.array(edges, np.int64)


#: Rounds in which the members of a block are compared with a pivot and a neighbour.
PIVOT_ROUNDS = 2

#: A block with up to so many members outside its largest group has them compared with all its members.
FEW_STRAYS = 16

#: Rows of the table that turns away texts without a partner, 64 bits each.
FILTER_WORDS = 1 << 17

#: 64-bit words of the sketch of fixed size.
SKETCH_WORDS = 16

#: Lower ends of the size bands; sketches are only compared within a band.
BANDS = _bands()


def set_hash(shingles: np.ndarray) -> int:
    """One number for a whole set; two of N different sets agree with a chance of about N * N / 2**65."""
    both = np.uint64(len(shingles)) + bytetext.mix(shingles + np.uint64(0x632BE59BD9B4E019)).sum(dtype=np.uint64)
    return int(bytetext.mix(np.array([both], np.uint64)).view(np.int64)[0])


def sketch_blocks(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Codes of the sketch blocks of a sorted set, for its own size band and for larger ones a similar set may be in."""
    n = len(shingles)
    if not n:
        return np.zeros(0, np.int64)
    codes = []
    high, mixed = shingles >> np.uint64(32), bytetext.mix(shingles ^ np.uint64(0xD1B54A32D192ED03))
    first, last = np.searchsorted(BANDS, [n, n * 100 // percent], "right") - 1
    for band in range(first, last + 1):
        largest = int(BANDS[band + 1]) - 1
        differing = 2 * largest * (100 - percent) // (100 + percent)
        spare = differing // 3
        block = (high * np.uint64(differing + 1 + spare)) >> np.uint64(32)  # rises with the sorted hashes
        starts = np.flatnonzero(np.diff(block, prepend=np.uint64(1 << 63)))
        sizes = np.diff(starts, append=n)
        counts = np.bincount(sizes)
        counts[0] = differing + 1 + spare - len(starts)
        left_out = int(np.searchsorted(np.cumsum(counts), spare, "right")) - 1  # blocks of up to this size
        code = np.bitwise_xor.reduceat(mixed, starts) + block[starts] * np.uint64(0x9E3779B97F4A7C15)
        code = bytetext.mix(code + np.uint64((band * 2 + 1) * 0xC2B2AE3D27D4EB4F % (1 << 64)))
        if left_out < 0:  # too many empty blocks to leave out: they count as equal too
            empty = np.setdiff1d(np.arange(differing + 1 + spare, dtype=np.uint64), block[starts])
            code = np.concatenate([code, bytetext.mix(empty + np.uint64(band * 2 * 0xC2B2AE3D27D4EB4F % (1 << 64)))])
        else:
            code = code[sizes > left_out]
        codes.append(code)
    return np.concatenate(codes).view(np.int64)


def _describe(docs: DataFrame, width: int) -> DataFrame:
    """``(doc_id, n_shingles, set_id)`` of every row."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in bytetext.pieces(batch, "text"):
                own = _sets(data, offsets, width)
                sizes = pa.array([len(x) for x in own], pa.int64())
                ids = pa.array([set_hash(x) if len(x) else None for x in own], pa.int64())
                yield pa.RecordBatch.from_arrays([rows.column(0), sizes, ids], ["doc_id", "n_shingles", "set_id"])

    return docs.select("doc_id", "text").mapInArrow(describe, "doc_id bigint, n_shingles bigint, set_id bigint")


def _sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    hashes, at = bytetext.words(data, offsets)
    return [bytetext.shingles(hashes[a:b], width) for a, b in zip(at[:-1], at[1:], strict=True)]


def _blocks(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``(set_id, blocks)`` of the sets with shingles; a task gives a repeated set once."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, data, offsets in bytetext.pieces(batch, "text"):
                ids, blocks = [], []
                for own in _sets(data, offsets, width):
                    if len(own) and (name := set_hash(own)) not in seen:
                        seen.add(name)
                        ids.append(name)
                        blocks.append(sketch_blocks(own, percent))
                if ids:
                    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), _lists(blocks)], ["set_id", "blocks"])

    return docs.select("text").mapInArrow(sketch, "set_id bigint, blocks array<bigint>")


def _shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """``(set_id, n, sketch, long_sketch, shingles)`` of each text."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in bytetext.pieces(batch, "text"):
                own = [x for x in _sets(data, offsets, width) if len(x)]
                if not own:
                    continue
                ids = pa.array([set_hash(x) for x in own], pa.int64())
                sizes = np.array([len(x) for x in own], np.int64)
                listed = _lists([x.view(np.int64) for x in own])
                sketches = _lists([parity_sketch(x, SKETCH_WORDS) for x in own])
                long_sketches = _lists([parity_sketch(x, long_sketch_words(len(x))) for x in own])
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(sizes), sketches, long_sketches, listed],
                    ["set_id", "n", "sketch", "long_sketch", "shingles"],
                )

    schema = "set_id bigint, n bigint, sketch array<bigint>, long_sketch array<bigint>, shingles array<bigint>"
    return docs.select("text").mapInArrow(sets, schema)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, arrays)]), pa.int32()), pa.array(np.concatenate(arrays)))


def parity_sketch(shingles: np.ndarray, words: int) -> np.ndarray:
    """``words`` 64-bit words in which every shingle flips one bit."""
    bit = bytetext.mix(shingles) % np.uint64(64 * words)
    odd = np.bincount(bit.astype(np.int64), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def long_sketch_words(n: int) -> int:
    """Words of the long sketch of ``n`` shingles: a power of two that gives each at least one bit."""
    return max(SKETCH_WORDS, 1 << (-(-n // 64) - 1).bit_length())


def _near(percent: int) -> Column:
    """Whether sizes and sketches of ``a`` and ``b`` allow a link."""
    apart = sum((F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    return (100 + percent) * apart <= (100 - percent) * (F.col("n_a") + F.col("n_b"))


def _folded(sketch: str, words: Column) -> Column:
    """The long sketch ``sketch`` as it would be with only ``words`` words: its parts, XORed."""
    return F.aggregate(
        F.sequence(F.lit(1), F.size(sketch), words),
        F.array_repeat(F.lit(0).cast("long"), words),
        lambda acc, at: F.zip_with(acc, F.slice(sketch, at, words), lambda x, y: x.bitwiseXOR(y)),
    )


def _bits_apart() -> Column:
    """The number of bits in which the long sketches of ``a`` and ``b`` differ."""
    words = F.least(F.size("long_sketch_a"), F.size("long_sketch_b"))
    bits = F.zip_with(
        _folded("long_sketch_a", words), _folded("long_sketch_b", words), lambda x, y: F.bit_count(x.bitwiseXOR(y))
    )
    return F.aggregate(bits, F.lit(0), lambda acc, x: acc + x)


def _side(sets: DataFrame, name: str, *columns: str) -> DataFrame:
    return sets.select(F.col("set_id").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in columns])


def _links(pairs: DataFrame, sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """The pairs ``(a, b)`` of set ids that are similar enough, found by counting their common shingles."""
    close = pairs.join(_side(sets, "a", "n", "sketch"), "a").join(_side(sets, "b", "n", "sketch"), "b")
    close = scratch.save(close.where(_near(percent)).select("a", "b"), "close")
    close = close.join(_side(sets, "a", "n", "long_sketch"), "a").join(_side(sets, "b", "n", "long_sketch"), "b")
    near = (100 + percent) * _bits_apart() <= (100 - percent) * (F.col("n_a") + F.col("n_b"))
    close = scratch.save(close.where(near).select("a", "b"), "closer")
    ends = [_maybe_in(sets, close.select(F.col(end).alias("set_id")), "set_id") for end in ("a", "b")]
    both = close.join(_side(ends[0], "a", "n", "shingles"), "a").join(_side(ends[1], "b", "n", "shingles"), "b")
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    linked = 100 * common >= percent * (F.col("n_a") + F.col("n_b") - common)
    return scratch.save(both.where(linked).select("a", "b"), "linked")


def _unordered(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _stray_pairs(members: DataFrame, sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Pairs ``(a, b)`` of sets that share a block, one of them outside the block's largest group."""
    known = scratch.save(members.join(sets.select("set_id", "n", "sketch"), "set_id"), "known")
    columns = ("set_id", "component", "n", "sketch")
    stray = known.where("component != main").select("block", *[F.col(c).alias(f"{c}_a") for c in columns])
    other = known.select(F.col("block").alias("same"), *[F.col(c).alias(f"{c}_b") for c in columns])
    apart = F.col("component_a") != F.col("component_b")
    pairs = stray.join(other, (F.col("block") == F.col("same")) & apart & _near(percent))
    return pairs.select(*_unordered("set_id_a", "set_id_b"))


def _rare_pairs(members: DataFrame, sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Pairs ``(a, b)`` of sets of different groups that share one of their rarest shingles.

    Let all shingles be sorted by the number of groups that have them. If two
    sets are linked, the first shingle they share has at least all their other
    common ones after it, so it cannot stand far back in either. What a template
    gives to all of its texts comes last and is not reached.
    """
    crowd = scratch.save(members.select("set_id", "component").distinct(), "crowd")
    held = crowd.join(sets.select("set_id", "n", "shingles"), "set_id")
    held = held.select("set_id", "component", "n", F.explode("shingles").alias("shingle"))
    groups = held.select("shingle", "component").distinct().groupBy("shingle").agg(F.count("*").alias("groups"))
    met = held.join(scratch.save(groups.where("groups > 1"), "met"), "shingle")

    # Shingles of one group only come first; they are counted but lead to no other group.
    own = Window.partitionBy("set_id")
    place = F.col("n") - F.count("*").over(own) + F.row_number().over(own.orderBy("groups", "shingle"))
    least_common = F.ceil(F.lit(percent) * F.col("n") / 100)
    rare = met.withColumn("place", place).where(F.col("place") <= F.col("n") - least_common + 1)
    rare = rare.select("shingle", "set_id", "component", "n", "place").join(sets.select("set_id", "sketch"), "set_id")
    rare = scratch.save(rare, "rare")

    # The smaller of two linked sets has a larger part of its shingles in common.
    most_common = F.ceil(F.lit(2 * percent) * F.col("n") / (100 + percent))
    smaller = rare.where(F.col("place") <= F.col("n") - most_common + 1)
    columns = ("set_id", "component", "n", "sketch")
    a, b = (x.select("shingle", *[F.col(c).alias(f"{c}_{end}") for c in columns]) for x, end in ((smaller, "a"), (rare, "b")))
    fitting = F.expr(f"component_a != component_b and n_a <= n_b and {percent} * n_b <= 100 * n_a")
    return a.join(b, "shingle").where(fitting & _near(percent)).select(*_unordered("set_id_a", "set_id_b")).distinct()


def _group_sets(shared: DataFrame, sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """``(node, component)`` of the linked sets among those that share blocks, ``shared(block, set_id)``."""
    links = groups = None
    members = shared.withColumn("component", F.col("set_id"))
    for turn in range(PIVOT_ROUNDS + 1):
        if turn < PIVOT_ROUNDS:
            order = Window.partitionBy("block").orderBy(F.xxhash64(F.lit(turn), "set_id"), "set_id")
            one = F.struct("set_id", "component")
            partners = F.array(F.first(one).over(order), F.lag(one).over(order))
            pairs = members.select("set_id", "component", partners.alias("partners"))
            pairs = pairs.select("set_id", "component", F.explode("partners").alias("other")).where("component != other.component")
            pairs = pairs.select(*_unordered("set_id", "other.set_id")).distinct()
        else:
            few = _stray_pairs(members.where(F.col("strays") <= FEW_STRAYS), sets, percent, scratch)
            many = _rare_pairs(members.where(F.col("strays") > FEW_STRAYS), sets, percent, scratch)
            pairs = few.unionByName(many).distinct()
        found = _links(scratch.save(pairs, "pairs"), sets, percent, scratch)
        links = found if links is None else links.unionByName(found)
        groups = connected_components(links, scratch)
        if turn < PIVOT_ROUNDS:
            own = shared.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
            own = scratch.save(own.withColumn("component", F.coalesce("component", "set_id")), "own")
            apart = own.groupBy("block", "component").count().groupBy("block")
            strays = F.sum("count") - F.max("count")
            apart = apart.agg(F.max_by("component", "count").alias("main"), strays.alias("strays")).where("strays > 0")
            apart = scratch.save(apart, "apart")
            if apart.isEmpty():
                break
            members = scratch.save(own.join(apart, "block"), "members")
    return groups


def _maybe_in(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Most of ``rows`` whose ``key`` is not ``wanted`` are dropped, and none that is, before they are moved.

    The ids are marked in a table of ``FILTER_WORDS`` words at most, so that it
    can go to every task whatever the number of ids.
    """
    place = F.xxhash64(key)
    word, bit = F.pmod(F.shiftright(place, 6), F.lit(FILTER_WORDS)), F.expr(f"shiftleft(1L, cast(xxhash64({key}) & 63 as int))")
    marks = wanted.select(word.alias("_word"), bit.alias("bit")).groupBy("_word").agg(F.bit_or("bit").alias("_bits"))
    met = rows.withColumn("_word", word).join(F.broadcast(marks), "_word")
    return met.where(F.col("_bits").bitwiseAND(bit) != 0).drop("_word", "_bits")


def similar_groups(docs: DataFrame, *, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs(doc_id, text)``.

    Two documents are linked when their common shingles of ``width`` words are
    at least ``percent`` percent of all their shingles. ``component_id`` is the
    smallest ``doc_id`` that links lead to, the document itself included. Null
    texts and texts without words have no shingles and are linked with nothing.
    Rows with equal ids are separate documents; other columns are ignored, and
    an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "similar")
    documents = scratch.save(_describe(docs, width), "documents")

    # Blocks that several sets share. Copies within a task have left one row each, so no copy floods a block.
    order = Window.partitionBy("block").orderBy("set_id")
    blocks = _blocks(docs, width, percent).select(F.explode("blocks").alias("block"), "set_id")
    blocks = blocks.withColumns({"before": F.min("set_id").over(order), "after": F.lead("set_id").over(order)})
    shared = scratch.save(blocks.where("set_id != before or set_id != after").select("block", "set_id").distinct(), "shared")

    # The shingles of one text for each of those sets.
    wanted = scratch.save(shared.select("set_id").distinct(), "wanted")
    wanted = documents.join(wanted, "set_id", "left_semi").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    wanted = scratch.save(wanted.select("doc_id"), "texts")
    texts = _maybe_in(docs.select("doc_id", "text"), wanted, "doc_id").join(wanted, "doc_id", "left_semi")
    sets = scratch.save(_shingle_sets(texts, width).dropDuplicates(["set_id"]), "sets")

    groups = _group_sets(shared, sets, percent, scratch)
    first = scratch.save(documents.groupBy("set_id").agg(F.min("doc_id").alias("first_id")), "first")
    grouped = first.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    grouped = scratch.save(grouped.withColumn("component", F.coalesce("component", "set_id")), "grouped")
    least = scratch.save(grouped.groupBy("component").agg(F.min("first_id").alias("component_id")), "least_id")
    named = scratch.save(grouped.join(least, "component").select("set_id", "component_id"), "named")
    scratch.keep_only("documents", "named")
    return documents.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
