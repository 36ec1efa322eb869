"""Similarity join of documents on their word n-grams.

Documents that share a band of MinHash values are candidates.  Their values
are compared a few at a time, and a pair is dropped as soon as the posterior
probability that its Jaccard similarity reaches the threshold falls below a
tolerance.  The exact similarity of the n-gram sets decides about the rest.
Equal texts are compared once.  Large groups of candidates are first split by
their members' rarest n-grams, as texts that share only what many have cannot
reach the threshold.  Groups are compared in blocks of bounded size, and only
counts and one edge per document leave a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.llm.batches import flat_bytes, pieces, stored
from viewpulse.llm.components import components

BANDS, ROWS = 25, 5          # a pair at 0.8 misses all bands once in 20,000 times
VALUES = 128
STEP = 32                    # values compared between two looks at the posterior
BLOCK = 512                  # documents of a group that one task compares with another block

_rng = np.random.default_rng(97)
FACTORS = _rng.integers(0, 2 ** 32, VALUES, dtype=np.uint32) | np.uint32(1)
FLIPS = _rng.integers(0, 2 ** 32, VALUES, dtype=np.uint32)
BYTE = _rng.integers(0, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PLACE = _rng.integers(0, 2 ** 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
GRAM = np.uint64(0x9E3779B97F4A7C15)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words and how many each text has.

    Words are separated by white space below U+0080.  A text of fewer words
    than ``n`` has one run of all of them, an empty one has none.
    """
    data, offsets = flat_bytes(texts)
    gap = (data == 32) | ((data >= 9) & (data <= 13))
    first = ~gap
    first[1:] &= gap[:-1]
    inner = offsets[:-1][np.diff(offsets) > 0]
    first[inner] = ~gap[inner]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    place = np.arange(len(data), dtype=np.int64)
    place[starts[0]:] -= np.repeat(starts, np.diff(np.append(starts, len(data))))
    code = BYTE[data] * PLACE[place & 63] + (place >> 6).astype(np.uint64)
    code[gap] = 0
    words = _mix(np.add.reduceat(code, starts))
    count = np.diff(np.searchsorted(starts, offsets))
    ends = np.cumsum(count)
    size = np.minimum(count, n)                                    # words per run of each text
    runs = np.where(count > 0, count - size + 1, 0)
    at = np.arange(runs.sum()) + np.repeat(ends - count - (np.cumsum(runs) - runs), runs)
    size, out = np.repeat(size, runs), np.zeros(len(at), np.uint64)
    for k in range(n):
        word = words[np.minimum(at + k, len(words) - 1)]
        out = np.where(k < size, out * GRAM + word, out)
    return _mix(out), runs


def signatures(grams: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """MinHash values, one row per text; texts without a run have none to share."""
    out = np.zeros((len(runs), VALUES), np.uint32)
    full = np.flatnonzero(runs)
    if len(full):
        starts, short = (np.cumsum(runs) - runs)[full], (grams >> np.uint64(32)).astype(np.uint32)
        for k in range(VALUES):
            out[full, k] = np.minimum.reduceat((short ^ FLIPS[k]) * FACTORS[k], starts)
    return out


def least_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """Fewest equal values of the first n that keep a pair alive.

    The similarity has a uniform prior; with m of n values equal its posterior
    is proportional to s^m (1 - s)^(n - m).
    """
    s = (np.arange(20_000) + 0.5) / 20_000
    out = {}
    for n in range(STEP, VALUES + 1, STEP):
        weight = np.exp((logs := np.arange(n + 1)[:, None] * np.log(s) + (n - np.arange(n + 1))[:, None] * np.log1p(-s))
                        - logs.max(1, keepdims=True))
        reach = weight[:, s >= threshold].sum(1) / weight.sum(1)
        out[n] = int(np.argmax(reach >= tolerance))
    return out


def similar_pairs(values: np.ndarray, grams: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray,
                  threshold: float, least: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a ``left`` and a later or ``right`` document that reach the threshold."""
    vocabulary, column = np.unique(grams, return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    mark, found = np.zeros(len(vocabulary), bool), []
    for i in left:
        others = right[right > i] if left is right else right
        for n, m in least.items():                                  # drop pairs as the evidence comes in
            if n == STEP:
                equal = np.zeros(len(others), int)
            equal = equal + (values[others, n - STEP:n] == values[i, n - STEP:n]).sum(1)
            others, equal = others[equal >= m], equal[equal >= m]
        if len(others):
            own = column[starts[i]:starts[i] + sizes[i]]
            mark[own] = True
            at = np.repeat(starts[others] - (np.cumsum(sizes[others]) - sizes[others]), sizes[others])
            shared = np.add.reduceat(mark[column[np.arange(len(at)) + at]].astype(int),
                                     np.cumsum(sizes[others]) - sizes[others])
            mark[own] = False
            others = others[shared >= threshold * (sizes[i] + sizes[others] - shared) - 1e-9]
            found.append(np.column_stack([np.full(len(others), i), others]))
    pairs = np.concatenate(found) if found else np.zeros((0, 2), int)
    return pairs[:, 0], pairs[:, 1]


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest connected index of each of ``n`` items."""
    root = np.arange(n)
    while True:
        new = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _hung(buckets: DataFrame, by: list[str]) -> DataFrame:
    """Components of documents that meet in a bucket: each hangs from the bucket's smallest one."""
    first = F.first("id").over(Window.partitionBy(*by).orderBy("id"))
    return components(buckets.select(F.col("id").alias("a"), first.alias("b")))


def _with_roots(found: DataFrame) -> DataFrame:
    return found.unionByName(found.select(F.col("root").alias("node"), "root").distinct())


def _in_blocks(members: DataFrame) -> DataFrame:
    """Members with the number of ``blocks`` that their group is compared in."""
    groups = members.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    return members.join(groups, "root").select("node", "root", "blocks")


def split_by_rare_grams(grams: DataFrame, threshold: float) -> DataFrame:
    """Split groups of documents without parting two that reach the threshold.

    ``grams`` has one row per ``root``, ``id`` and different ``gram``, and the
    document's number of them as ``size``.  Two sets of that similarity share
    one of the rarest ``size - ceil(threshold * size) + 1`` grams of each,
    whatever counts as rare, as long as all documents of a group agree on it.
    Returns ``node`` and ``root`` of documents that still have company.
    """
    usual = grams.groupBy("root", "gram").agg(F.count("*").alias("texts"))
    order = Window.partitionBy("id").orderBy("texts", "gram")
    rare = (grams.join(usual, ["root", "gram"]).withColumn("place", F.row_number().over(order))
            .where(F.col("place") <= F.col("size") - F.ceil(F.col("size") * threshold - 1e-9) + 1).where("texts > 1"))
    return _hung(rare.select("root", "gram", "id"), ["root", "gram"])


def similar_documents(docs: DataFrame, n: int = 5, threshold: float = 0.8, tolerance: float = 1e-4,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """Join documents whose sets of ``n``-word runs have a Jaccard similarity of
    ``threshold`` or more.

    Returns one row per document: the key, ``class_id`` (smallest key of the
    documents connected by such links), ``copy_of`` (smallest key with the
    same text) and ``n_links``, the number of different texts it is similar
    to.  Null and empty texts are copies of each other without other links.
    Rows without a key are left out; repeated rows are repeated.
    """
    least = least_matches(threshold, tolerance)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            digests = [blake2b((t or "").encode("utf-8"), digest_size=16).digest() for t in piece.column(1).to_pylist()]
            grams, runs = shingles(piece.column(1), n)
            values = signatures(grams, runs)
            yield pa.RecordBatch.from_arrays(
                [piece.column(0), pa.array(digests, pa.binary()), pa.array([v.tobytes() if r else None
                 for v, r in zip(values, runs)], pa.binary())], names=["id", "digest", "minhash"])

    rows = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text")).where("id IS NOT NULL")
    kind = rows.schema["id"].dataType.simpleString()
    signed = stored(rows.mapInArrow(sign, f"id {kind}, digest binary, minhash binary"), "signatures")
    firsts = signed.groupBy("digest").agg(F.min("id").alias("id"), F.first("minhash").alias("minhash"))
    firsts = stored(firsts, "different-texts")

    band = f"transform(sequence(0, {BANDS - 1}), b -> xxhash64(b, substring(minhash, b * {4 * ROWS} + 1, {4 * ROWS})))"
    buckets = firsts.where("minhash IS NOT NULL").select("id", F.explode(F.expr(band)).alias("bucket"))
    members = stored(_in_blocks(_with_roots(_hung(buckets, ["bucket"]))), "candidates")

    def different_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            grams, runs = shingles(piece.column(1), n)
            for i, own in enumerate(np.split(grams, np.cumsum(runs)[:-1])):
                own = np.unique(own).view(np.int64)
                same = pa.array(np.full(len(own), i))
                yield pa.RecordBatch.from_arrays([piece.column(0).take(same), piece.column(2).take(same), pa.array(own),
                                                  pa.array(np.full(len(own), len(own)))], names=["id", "root", "gram", "size"])

    crowded = members.where("blocks > 1").select(F.col("node").alias("id"), "root")
    grams = (rows.join(crowded, "id").dropDuplicates(["id"]).select("id", "text", "root")
             .mapInArrow(different_grams, f"id {kind}, root {kind}, gram bigint, size bigint"))
    smaller = _with_roots(split_by_rare_grams(stored(grams, "grams"), threshold))
    members = (members.where("blocks = 1").unionByName(_in_blocks(smaller))
               .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")))

    def gram_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            grams, runs = shingles(piece.column(piece.schema.get_field_index("text")), n)
            sets = [np.unique(g).tobytes() for g in np.split(grams, np.cumsum(runs)[:-1])]
            yield pa.RecordBatch.from_arrays([*piece.columns[:1], *piece.columns[2:], pa.array(sets, pa.binary())],
                                             names=["id", "root", "blocks", "block", "minhash", "grams"])

    texts = rows.join(members.withColumnRenamed("node", "id"), "id").join(firsts.select("id", "minhash"), "id")
    sets = (texts.dropDuplicates(["id"]).select("id", "text", "root", "blocks", "block", "minhash")
            .mapInArrow(gram_sets, f"id {kind}, root {kind}, blocks int, block int, minhash binary, grams binary"))
    sets = (sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))

    def compare(group: pa.Table) -> pa.Table:
        ids = group["id"].combine_chunks()
        values = np.stack([np.frombuffer(v, np.uint32) for v in group["minhash"].to_pylist()])
        grams = [np.frombuffer(g, np.uint64) for g in group["grams"].to_pylist()]
        block = group["block"].to_numpy()
        low = np.flatnonzero(block == group["low"][0].as_py())
        high = np.flatnonzero(block == group["high"][0].as_py())
        if group["low"][0].as_py() == group["high"][0].as_py():
            high = low
        a, b = similar_pairs(values, np.concatenate(grams), np.array([len(g) for g in grams]), low, high, threshold, least)
        links = np.bincount(np.concatenate([a, b]), minlength=len(ids))
        linked = np.flatnonzero(links)
        root = _roots(len(ids), a, b)[linked]
        return pa.table({"id": ids.take(pa.array(linked)), "root": ids.take(pa.array(root)), "links": links[linked]})

    found = stored(sets.groupBy("root", "low", "high").applyInArrow(compare, f"id {kind}, root {kind}, links bigint"),
                   "similar-texts")
    groups = components(found.selectExpr("id AS a", "root AS b"))
    links = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    firsts = (firsts.select("digest", F.col("id").alias("copy_of"))
              .join(links.withColumnRenamed("id", "copy_of"), "copy_of", "left")
              .join(groups.withColumnRenamed("node", "copy_of"), "copy_of", "left"))
    return signed.select("id", "digest").join(firsts, "digest").select(
        F.col("id").alias(key), F.coalesce("root", "copy_of").alias("class_id"), "copy_of",
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
