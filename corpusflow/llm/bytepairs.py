"""Byte-level BPE: texts to token ids by the merge ranks of a published vocabulary, and back.

A text is split by the vocabulary's pattern and every piece is merged on its
own. A segment tree over the byte positions of a piece holds the rank of the
pair that begins at each position; its root is the lowest rank, leftmost first.
A merge changes the pairs of the token and of the one before it only, so it
costs a few updates along the tree, and a piece of any length takes
``n log n`` steps. Short pieces, which are nearly all, are merged side by side:
their trees are the rows of one array.

No piece goes on past a space between two other characters, so texts are first
cut there. A part that a task has met before is neither split nor merged again.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from corpusflow.llm import bytetext

#: How the published byte-level vocabularies split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces of up to this many bytes are merged side by side, so many at once that their trees fit the processor's cache.
SHORT, AT_ONCE = 32, 1 << 12

#: A task remembers parts of texts of about this many characters in all.
REMEMBERED = 1 << 22

#: A space beside other white space, and the places where a text that has one can be cut.
WIDE_SPACE, CUT = re.compile(r" (?:(?=\s)|(?<=\s\s))"), re.compile(r"(?<=\S)(?= \S)")

#: Stands for the rank of a pair that the vocabulary does not have.
NO_RANK = 1 << 60


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file, one line each: the token in Base64, a space and its rank, which is its id too."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def merge(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """The token ids of one piece; all single bytes must have a rank."""
    if piece in ranks:
        return (ranks[piece],)
    n, rank_of = len(piece), ranks.get
    leaves = 1 << (n - 1).bit_length()
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    # A pair is its rank times n plus its position, so the smallest is the leftmost of the lowest rank.
    level = [rank_of(piece[i : i + 2], NO_RANK) * n + i for i in range(n - 1)] + [NO_RANK] * (leaves - n + 1)
    tree = level
    while len(level) > 1:
        level = list(map(min, level[::2], level[1::2]))
        tree = level + tree
    tree.insert(0, NO_RANK)  # the root is at 1, and below each node are those at twice its place
    while (least := tree[1]) < NO_RANK:
        i = least % n
        gone = after[i]
        end = after[i] = after[gone]
        changed = [(gone, NO_RANK), (i, NO_RANK)]
        if end < n:
            before[end] = i
            changed[1] = (i, rank_of(piece[i : after[end]], NO_RANK) * n + i)
        if i:
            changed.append((before[i], rank_of(piece[before[i] : end], NO_RANK) * n + before[i]))
        for position, pair in changed:
            node = leaves + position
            tree[node] = pair
            while node > 1:
                beside = tree[node ^ 1]
                if beside < pair:
                    pair = beside
                node >>= 1
                if tree[node] == pair:
                    break
                tree[node] = pair
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return tuple(ids)


@dataclass(frozen=True)
class Vocabulary:
    """Ranks of tokens, and of every pair of tokens that make one: ``pairs`` is sorted and ``pair_ranks`` goes with it.

    ``byte_pairs`` has the rank of every two bytes, or ``NO_RANK``.
    """

    ranks: dict[bytes, int]
    size: int
    pairs: np.ndarray
    pair_ranks: np.ndarray
    byte_pairs: np.ndarray

    @staticmethod
    def of(ranks: dict[bytes, int]) -> Vocabulary:
        size, found = max(ranks.values()) + 1, {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    found[left * size + right] = rank
        pairs = np.array(sorted(found), np.int64)
        byte_pairs = np.array([ranks.get(bytes([a, b]), NO_RANK) for a in range(256) for b in range(256)], np.int64)
        return Vocabulary(ranks, size, pairs, np.array([found[x] for x in pairs.tolist()], np.int64), byte_pairs)

    def pair_keys(self, left: np.ndarray, right: np.ndarray, position: np.ndarray, leaves: int) -> np.ndarray:
        """What the trees hold for pairs of ids: rank times ``leaves`` plus position, or ``NO_RANK``."""
        if not len(self.pairs):
            return np.full(left.shape, NO_RANK)
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at] * leaves + position, NO_RANK)


def merge_side_by_side(pieces: Sequence[bytes], vocabulary: Vocabulary, leaves: int) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of pieces of at most ``leaves`` bytes, a power of two, in a row, and how many each has; see :func:`merge`."""
    single = np.array([vocabulary.ranks[bytes([i])] for i in range(256)], np.int64)
    data = np.frombuffer(b"".join(p.ljust(leaves, b"\0") for p in pieces), np.uint8).reshape(-1, leaves)
    ids = single[data]
    sizes, places = np.array([len(p) for p in pieces]), np.arange(leaves)
    live = places < sizes[:, None]
    after, before = np.tile(places + 1, (len(pieces), 1)), np.tile(places - 1, (len(pieces), 1))
    tree = np.full((len(pieces), 2 * leaves), NO_RANK)
    first = vocabulary.byte_pairs[data[:, :-1].astype(np.int64) << 8 | data[:, 1:]]
    tree[:, leaves:-1] = np.where(live[:, 1:] & (first < NO_RANK), first * leaves + places[:-1], NO_RANK)
    width = leaves
    while width > 1:
        tree[:, width // 2 : width] = np.minimum(tree[:, width : 2 * width : 2], tree[:, width + 1 : 2 * width : 2])
        width //= 2
    row = np.flatnonzero(tree[:, 1] < NO_RANK)
    while len(row):
        rank, i = np.divmod(tree[row, 1], leaves)
        gone = after[row, i]
        end = after[row, gone]
        ids[row, i] = rank  # the rank of a pair is the id of the token that it makes
        live[row, gone] = False
        after[row, i] = end
        more, end = end < sizes[row], np.minimum(end, leaves - 1)
        before[row[more], end[more]] = i[more]
        left = np.maximum(before[row, i], 0)
        tree[row, leaves + gone] = NO_RANK
        tree[row, leaves + left] = vocabulary.pair_keys(ids[row, left], rank, left, leaves)
        # Last, as the first token of a piece has no left neighbour and stands for it above.
        tree[row, leaves + i] = np.where(more, vocabulary.pair_keys(rank, ids[row, end], i, leaves), NO_RANK)
        node = leaves + np.stack([gone, left, i])
        while node[0, 0] > 1:
            node >>= 1
            tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
        row = row[tree[row, 1] < NO_RANK]
    return ids[live], live.sum(axis=1)


class Encoded:
    """Strings with their ids: every string has a number, and the ids of all numbers stand in one array."""

    def __init__(self):
        self.numbers: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def add(self, names: Sequence[str], ids: np.ndarray, counts: np.ndarray) -> None:
        """Add new strings; ``ids`` has those of all of them in a row, ``counts`` how many each has."""
        self.numbers.update(zip(names, range(len(self.numbers), len(self.numbers) + len(names)), strict=True))
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])

    def ids_of(self, names: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of known strings in a row, and where those of each end, after a 0."""
        at = np.fromiter(map(self.numbers.__getitem__, names), np.int64)
        counts = self.ends[at + 1] - self.ends[at]
        ends = np.concatenate([[0], np.cumsum(counts)])
        return self.ids[np.repeat(self.ends[at] - ends[:-1], counts) + np.arange(ends[-1])], ends


class Encoder:
    """Encodes texts and remembers their parts, as :func:`parts_of` cuts them, and the pieces of those."""

    def __init__(self, vocabulary: Vocabulary, split: Callable[[str], list[str]]):
        self.vocabulary, self.split = vocabulary, split
        self.forget()

    def forget(self) -> None:
        self.parts, self.pieces, self.characters = Encoded(), Encoded(), 0

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where those of each text end, after a 0."""
        if self.characters > REMEMBERED:
            self.forget()
        cut = [parts_of(text) for text in texts]
        self._learn_parts(set(chain.from_iterable(cut)) - self.parts.numbers.keys())
        ids, ends = self.parts.ids_of(chain.from_iterable(cut))
        return ids, ends[np.cumsum([0, *map(len, cut)])]

    def _learn_parts(self, new: set[str]) -> None:
        # Parts with white space at the end only, or with none at the start, would run into others.
        plain = [part for part in new if part[:1] == " " and not part[1:2].isspace() and not part[-1].isspace()]
        others = list(new.difference(plain))
        pieces = self.split("".join(plain))
        stops, lengths = np.cumsum([0, *map(len, plain)]), np.cumsum([0, *map(len, pieces)])
        at = np.searchsorted(lengths, stops)
        split = [self.split(part) for part in others]
        pieces.extend(chain.from_iterable(split))
        at = np.concatenate([at, at[-1] + np.cumsum([len(x) for x in split], dtype=np.int64)])
        self._learn_pieces(set(pieces) - self.pieces.numbers.keys())
        ids, ends = self.pieces.ids_of(pieces)
        self.parts.add(plain + others, ids, np.diff(ends[at]))
        self.characters += int(stops[-1]) + sum(map(len, others))

    def _learn_pieces(self, new: set[str]) -> None:
        ranks, whole, long = self.vocabulary.ranks, [], []
        waiting: dict[int, list[tuple[str, bytes]]] = {8: [], 16: [], SHORT: []}
        for piece in new:
            data = piece.encode()
            if data in ranks:
                whole.append((piece, ranks[data]))
            elif len(data) > SHORT:
                long.append((piece, merge(data, ranks)))
            else:
                waiting[8 if len(data) <= 8 else 16 if len(data) <= 16 else SHORT].append((piece, data))
        self.pieces.add([x for x, _ in whole], np.array([i for _, i in whole], np.int64), np.ones(len(whole), np.int64))
        counts = np.array([len(ids) for _, ids in long], np.int64)
        self.pieces.add([x for x, _ in long], np.fromiter(chain.from_iterable(ids for _, ids in long), np.int64), counts)
        for leaves, own in waiting.items():
            for first in range(0, len(own), AT_ONCE):
                names, data = zip(*own[first : first + AT_ONCE], strict=True)
                self.pieces.add(names, *merge_side_by_side(data, self.vocabulary, leaves))


def parts_of(text: str) -> list[str]:
    """``text`` cut before every space that stands between two characters other than white space."""
    if WIDE_SPACE.search(text):
        return CUT.split(text)
    first, *rest = text.split(" ")
    return [first, *map(" ".__add__, rest)]


@cache
def newer_characters() -> str:
    """A character class of what ``regex`` takes for letters and digits, but the tokenizer library, with older tables, does not."""
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single = {bytes([i]): i for i in range(256)}
    newer: set[str] = set()
    for kind in (r"\p{L}", r"\p{N}"):
        known = tiktoken.Encoding(kind, pat_str=kind, mergeable_ranks=single, special_tokens={})
        newer |= set(regex.findall(kind, characters)) - set(known.decode(known.encode_ordinary(characters)))
    codes = np.array(sorted(map(ord, newer)), np.int64)
    runs = np.split(codes, np.flatnonzero(np.diff(codes) > 1) + 1) if len(codes) else []
    return "[" + "".join(f"\\U{r[0]:08x}-\\U{r[-1]:08x}" for r in runs) + "]" if runs else r"(?!)"


def splitter(pattern: str, newer: str) -> Callable[[str], list[str]]:
    """A function that splits a text into the matches of ``pattern``, with characters of the class ``newer`` as symbols."""
    parts, symbols = regex.compile(pattern), regex.compile(newer)
    runs = re.findall(r"\\U(.{8})-\\U(.{8})", newer)
    unknown = {chr(code) for first, last in runs for code in range(int(first, 16), int(last, 16) + 1)}

    def split(text: str) -> list[str]:
        if text.isascii() or unknown.isdisjoint(text):
            return parts.findall(text)
        return [text[m.start() : m.end()] for m in parts.finditer(symbols.sub("\0", text))]

    return split


def encode(docs: DataFrame, ranks: dict[bytes, int], *, pattern: str = PATTERN) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs(doc_id, text)``: the tokens of its whole text, without special tokens.

    A null or empty text has no tokens. ``pattern`` has to match every
    character and must not have groups. A match may begin with a space that
    stands between two other characters, but not go on past it. Rows with equal
    ids are separate documents; other columns are ignored, and an empty table
    gives an empty result. The ranks are sent to every executor once.
    """
    sent, newer = docs.sparkSession.sparkContext.broadcast(Vocabulary.of(ranks)), newer_characters()

    def to_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(sent.value, splitter(pattern, newer))
        for batch in batches:
            for rows, _, _ in bytetext.pieces(batch, "text"):
                ids, ends = encoder.encode([text or "" for text in rows.column(1).to_pylist()])
                found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([rows.column(0), found], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(to_ids, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, ranks: dict[bytes, int], *, name: str = "decoded") -> DataFrame:
    """The rows of ``encoded(ids, ...)`` with the bytes that their ids stand for in the column ``name``.

    Null ids count as none. An id that the ranks do not have is an error. An
    existing column ``name`` is replaced.
    """
    sent = encoded.sparkSession.sparkContext.broadcast(ranks)
    encoded = encoded.drop(name)
    at, schema = encoded.columns.index("ids"), StructType([*encoded.schema.fields, StructField(name, BinaryType())])
    names = schema.names

    def to_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in sent.value.items()}
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                rows = batch.slice(first, 512)
                texts = [b"".join([tokens[i] for i in ids or ()]) for ids in rows.column(at).to_pylist()]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.binary())], names)

    return encoded.mapInArrow(to_bytes, schema)
