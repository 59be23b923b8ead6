"""Seeded hashes that make sampling and splitting independent of partitioning.

``seeded_hash(seed, key)`` reads the first 8 hex digits of
``md5("<seed>:<key>")`` as an unsigned 32-bit number. It depends only on the
seed and the key, so a row lands on the same side of a split however the data
is partitioned, ordered or grown.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, key: str | Column) -> Column:
    """Unsigned 32-bit hash of ``"<seed>:<key>"`` as a bigint."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{int(seed)}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def is_test_row(seed: int, key: str | Column, test_percent: int) -> Column:
    """True when the seeded hash of ``key`` falls in the top ``test_percent`` buckets of 100."""
    return (seeded_hash(seed, key) % 100) >= (100 - int(test_percent))


def split_label(seed: int, key: str | Column, test_percent: int) -> Column:
    """``'test'`` or ``'train'`` for each row, by :func:`is_test_row`."""
    return F.when(is_test_row(seed, key, test_percent), F.lit("test")).otherwise(F.lit("train"))


def text_fingerprint(*cols: str | Column) -> Column:
    """SHA-256 of the given texts, length-prefixed so that no two tuples share an encoding.

    Used to compare long texts by a 32-byte key, so that shuffles carry digests
    instead of whole articles.
    """
    parts = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        parts.append(F.coalesce(F.concat(F.length(col).cast("string"), F.lit(":"), col), F.lit("-")))
    return F.sha2(F.concat_ws("|", *parts), 256)
