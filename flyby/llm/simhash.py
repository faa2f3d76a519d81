"""Near-duplicate texts by SimHash and meeting in the middle.

A text's fingerprint has 64 bits; bit i is set if over half of its word
shingles have bit i set in their hash.  Two texts are linked if their
fingerprints differ in few bits.  To find such pairs without comparing all,
every distinct fingerprint is sent to every 64-bit value within half that
distance: two fingerprints within the whole distance share such a value.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flyby.llm.components import connected_components
from flyby.llm.storage import stored

HASH_SEED = 42
SHINGLES_AT_ONCE = 100_000


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """The SimHash of one text, as a signed 64-bit integer.

    A-Z are lower-cased and words are runs of anything but ASCII white space.
    A text shorter than one shingle counts as one shingle; a text without
    words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    n = len(words) - size + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    counts = np.zeros(64, np.int64)
    for _ in range(0, n, SHINGLES_AT_ONCE):
        digests = b"".join(xxhash.xxh64_digest(s, HASH_SEED) for s in islice(shingles, SHINGLES_AT_ONCE))
        counts += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), signed=True)


def fingerprint(text: str | Column, shingle_words: int = 3) -> Column:
    """Column of SimHash fingerprints (bigint) of a text column."""
    @F.arrow_udf("bigint")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array((fingerprint_of(t.as_py(), shingle_words) for t in texts), pa.int64())

    return hashed(text)


def ball(radius: int) -> list[int]:
    """Every 64-bit mask with at most ``radius`` bits set, as signed integers."""
    masks = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``id_col, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable through links, the row's own
    included.  ``max_distance`` must be even: each side covers half of it.

    Copies are reduced to one fingerprint before anything is joined, so a
    group of copies of any size costs one row.  All fingerprints that meet at
    a value lie within half the distance of it, hence within the distance of
    each other; linking each to the smallest of them loses nothing, and there
    are never more than the ball holds (65 for distance 2).

    NULL and empty texts have fingerprint 0 and are linked like any other.
    Rows with a NULL id are kept; they get the component of their group.
    Repeated rows stay repeated.  Other columns of ``docs`` are not used.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    prints = stored(docs.select(F.col(id_col), fingerprint(text_col, shingle_words).alias("fingerprint")),
                    "fingerprints")
    groups = stored(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "fingerprint-groups")
    masks = F.array(*(F.lit(m).cast("bigint") for m in ball(max_distance // 2)))
    met = (groups.select("fingerprint", F.explode(masks).alias("mask"))
           .select(F.col("fingerprint").alias("b"), F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("at"))
           .withColumn("a", F.min("b").over(Window.partitionBy("at"))))
    links = (met.where("a != b").select("a", "b")
             .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
    linked = connected_components(links)
    classes = (groups.join(linked, groups.fingerprint == linked.node, "left")
               .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = stored(classes.join(smallest, "component").select("fingerprint", "component_id"), "classes")
    return prints.join(classes, "fingerprint").select(id_col, "fingerprint", "component_id")
