"""Removal of passages that an earlier document already holds.

A byte goes if it lies in a string of ``LEAST`` bytes that also starts in a
document with a smaller key.  Every such string is filed under the smallest
hash of the short runs in it, so equal strings meet under one hash; runs of
neighbouring strings with one hash form a segment.  Only segments whose hash
occurs in several texts are compared.  For these a Burrows-Wheeler transform
is built, and breadth-first backward extension finds where neighbouring
suffixes stop agreeing, by increasing length of the common prefix.  It ends
at the minimum length: what still hangs together then is a repeated string.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.llm.batches import flat_bytes, pieces, stored

LEAST = 50                   # bytes of a repeated string
GRAM = 24                    # bytes whose hash files it; far more texts share shorter runs by chance as a corpus grows
SEGMENT = 512                # strings in one segment at most
FILED = (1 << 40) - 1        # bits of a hash that look for other texts; chance matches are compared in full
TASK_BYTES = 4 << 20         # text whose segments one transform covers, on average


def filed(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Segments of texts that lie end to end: hash, text, start and number of strings."""
    n = len(data) - LEAST + 1
    none = np.zeros(0, np.int64)
    if n <= 0:
        return none, none, none, none
    h = data.astype(np.uint64)
    for k in (1, 2, 4):                                      # eight bytes in one number
        h = h[:-k] | (h[k:] << np.uint64(8 * k))
    words, h = h, h[:len(h) - GRAM + 8] * np.uint64(0x9E3779B97F4A7C15)
    for at in sorted({*range(8, GRAM - 8, 8), GRAM - 8}):
        h ^= h >> np.uint64(29)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        h ^= words[at:at + len(h)]
    h ^= h >> np.uint64(32)
    h *= np.uint64(0x94D049BB133111EB)
    width, k = LEAST - GRAM + 1, 1                           # short runs per string
    while 2 * k <= width:
        h, k = np.minimum(h[:-k], h[k:]), 2 * k
    if k < width:
        h = np.minimum(h[:-(width - k)], h[width - k:])
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = text[:n] == text[LEAST - 1:]
    new = np.ones(n, bool)
    new[1:] = (h[1:] != h[:-1]) | ~inside[:-1]
    starts = np.flatnonzero(new & inside)
    count = np.minimum(np.diff(np.append(starts, n)), np.maximum(offsets[1:][text[starts]] - LEAST + 1 - starts, 0))
    parts = -(-count // SEGMENT)                             # long runs of one hash are cut
    step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(starts, parts) + step * SEGMENT
    count = np.minimum(np.repeat(count, parts) - step * SEGMENT, SEGMENT)
    return h[starts].view(np.int64), text[starts], starts - offsets[:-1][text[starts]], count


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffix array by doubling the sorted length; the last symbol must be unique.

    A suffix's rank is the first row of those that still look alike.  Rows that
    stand alone are not sorted again.
    """
    n, bits = len(symbols), int(symbols.max() + 1).bit_length()
    key, k = symbols + 1, 1
    while 2 * k * bits < 63:                                 # several symbols in one number
        key = (key << k * bits) | np.append(key[k:], np.zeros(min(k, n), np.int64))
        k *= 2
    order, rank, rows = np.argsort(key, kind="stable"), np.empty(n, np.int64), np.arange(n)
    key, found = key[order], order
    while len(rows):
        fresh = np.append(True, key[1:] != key[:-1])
        rank[found] = np.maximum.accumulate(np.where(fresh, rows, 0))
        alone = fresh & np.append(fresh[1:], True)
        rows, found = rows[~alone], found[~alone]
        later = found + k
        key = rank[found] * (n + 1) + np.where(later < n, rank[np.minimum(later, n - 1)] + 1, 0)
        again = np.argsort(key, kind="stable")
        key, found = key[again], found[again]
        order[rows] = found
        k *= 2
    return order


def common_prefix_groups(symbols: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and the number of the group that shares ``least`` symbols.

    ``border[j]`` says that suffix j differs from the one before within the
    length reached.  Putting one symbol in front of both maps a pair of rows to
    the pair that the transform names, so each round adds the borders of one
    length more, and only rows without a border are looked at again.
    """
    order = suffix_order(symbols)
    before = symbols[order - 1]                              # the transform
    back = np.argsort(before, kind="stable")                 # row j is before[back[j]] and then row back[j]
    first = before[back]
    border = np.append(True, first[1:] != first[:-1])
    for _ in range(least - 1):
        open_ = np.flatnonzero(~border)
        if not len(open_):
            break
        group = np.cumsum(border, dtype=np.int32)
        border = border.copy()
        border[open_] = group[back[open_]] != group[back[open_ - 1]]
    return order, np.cumsum(border) - 1


def repeated_strings(segments: list[bytes], owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Segment and offset of each string that a segment of a smaller owner has too."""
    size = np.array([len(s) for s in segments], np.int64)
    ends = np.cumsum(size + 1)
    data = np.frombuffer(b"\0".join(segments) + b"\0", np.uint8).astype(np.int64) + len(segments)
    data[ends - 1] = np.arange(len(segments))                # ends differ, so nothing is shared across them
    order, group = common_prefix_groups(data, LEAST)
    segment = np.searchsorted(ends, order, side="right")
    owner = owners[segment]
    starts = np.flatnonzero(np.append(True, np.diff(group) != 0))
    again = owner > np.minimum.reduceat(owner, starts)[group]
    segment, at = segment[again], order[again]
    return segment, at - (ends - size - 1)[segment]


def cut(data: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """What is left without the strings that start in ``spans`` (start, number), and the number of cuts."""
    kept, at, cuts, end = [], 0, 0, -1
    for start, count in sorted(spans):
        stop = start + count - 1 + LEAST
        if start > end:                                      # not even adjacent to the last cut
            cuts += 1
            kept.append(data[at:start])
        at = end = max(end, stop)
    return b"".join([*kept, data[at:]]), cuts


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut from every whole text the strings that a smaller key's text has too.

    Returns the key, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal cuts) and
    ``kept``, the remaining UTF-8 bytes.  A null text counts as empty.  Rows
    without a key are left out.  Keys are integers, each of one row.
    """
    rows = docs.select(F.col(key).cast("bigint").alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    rows = rows.where("id IS NOT NULL")
    digest = F.sha2(F.encode("text", "UTF-8"), 256)
    known = stored(rows.select("id", F.unhex(digest).alias("digest"), F.octet_length("text").alias("size")), "text-digests")
    firsts = known.groupBy("digest").agg(F.min("id").alias("first"))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            hashes, at, _, _ = filed(*flat_bytes(piece.column(1)))
            yield pa.RecordBatch.from_arrays([pa.array(hashes & FILED), piece.column(0).take(pa.array(at))],
                                             names=["hash", "same"])

    # A hash counts if different texts have it; copies of one text are one.
    marked = rows.select(F.xxhash64(F.unhex(digest)).alias("same"), "text").mapInArrow(file, "hash bigint, same bigint")
    alike = Window.partitionBy("hash")
    shared = (marked.withColumns({"low": F.min("same").over(alike), "high": F.max("same").over(alike)})
              .where("low != high").groupBy("same").agg(F.collect_set(F.expr("int(hash & 2147483647)")).alias("hashes")))
    wanted = firsts.withColumn("same", F.xxhash64("digest")).join(shared, "same").select(F.col("first").alias("id"), "hashes")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            packed = [zlib.compress(t.encode("utf-8"), 1) for t in piece.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(packed, pa.binary())], names=["id", "packed"])

    # Texts travel compressed, and once: both joins below read the same shuffle, as both sides
    # of it are filtered alike.
    packed = rows.mapInArrow(pack, "id bigint, packed binary").where("id IS NOT NULL")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            texts = [zlib.decompress(p) for p in piece.column(1).to_pylist()]
            data, offsets = flat_bytes(pa.array(texts, pa.binary()))
            hashes, at, start, count = filed(data, offsets)
            wanted = piece.column(2)
            owner = np.repeat(np.arange(len(texts)), np.diff(wanted.offsets.to_numpy()))
            # One number for text and hash; a chance match only adds a segment to compare.
            keep = np.flatnonzero(np.isin((at << 31) + (hashes & 0x7FFFFFFF),
                                          (owner << 31) + wanted.flatten().to_numpy().astype(np.int64)))
            begin = offsets[at[keep]] + start[keep]
            raw = data.tobytes()
            cuts = [raw[b:b + c - 1 + LEAST] for b, c in zip(begin.tolist(), count[keep].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[keep]), piece.column(0).take(pa.array(at[keep])), pa.array(start[keep].astype(np.int64)),
                 pa.array(cuts, pa.binary())], names=["hash", "id", "start", "segment"])

    # Segments move once: their task also orders equal ones.  Of these, the first
    # document's is compared; all others hold only strings that it has as well.
    size = known.agg(F.sum("size")).first()[0] or 0
    tasks = max(1, -(-size // TASK_BYTES))
    found = (packed.join(wanted, "id").mapInArrow(segments, "hash bigint, id bigint, start bigint, segment binary")
             .withColumn("task", F.pmod(F.xxhash64("hash"), F.lit(tasks))).repartition("task")
             .withColumn("first", F.min("id").over(Window.partitionBy("task", "hash", "segment")))
             .withColumn("count", F.length("segment") - (LEAST - 1))
             .withColumn("segment", F.expr("CASE WHEN id = first THEN segment END")).drop("first"))

    def compare(group: pa.Table) -> pa.Table:
        copies = group.filter(pc.is_null(group["segment"])).select(["id", "start", "count"])
        group = group.filter(pc.is_valid(group["segment"]))
        _, place, count = np.unique(group["hash"].to_numpy(), return_inverse=True, return_counts=True)
        group = group.filter(pa.array(count[place] > 1))
        if not group.num_rows:
            return copies
        ids, start = group["id"].to_numpy(), group["start"].to_numpy()
        segment, at = repeated_strings(group["segment"].to_pylist(), ids)
        order = np.lexsort((at, segment))
        segment, at = segment[order], at[order]
        runs = np.flatnonzero(np.append(True, (np.diff(segment) != 0) | (np.diff(at) != 1))[:len(at)])
        return pa.concat_tables([copies, pa.table(
            {"id": ids[segment[runs]], "start": start[segment[runs]] + at[runs],
             "count": np.diff(np.append(runs, len(at))).astype(np.int32)}, schema=copies.schema)])

    compared = found.groupBy("task").applyInArrow(compare, "id bigint, start bigint, count int")
    again = (known.join(firsts, "digest").where(f"id != first AND size >= {LEAST}")
             .selectExpr("id", "0L AS start", f"size - {LEAST - 1} AS count"))
    spans = (compared.unionByName(again)
             .groupBy("id").agg(F.collect_list(F.struct("start", "count")).alias("spans")))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            texts = [zlib.decompress(p) for p in piece.column(1).to_pylist()]
            done = [cut(t, [(s["start"], s["count"]) for s in spans or []])
                    for t, spans in zip(texts, piece.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [piece.column(0), pa.array([len(t) for t in texts], pa.int64()),
                 pa.array([len(t) - len(k) for t, (k, _) in zip(texts, done)], pa.int64()),
                 pa.array([c for _, c in done], pa.int64()), pa.array([k for k, _ in done], pa.binary())],
                names=[key, "n_bytes", "n_removed", "n_spans", "kept"])

    return packed.join(spans, "id", "left").mapInArrow(
        finish, f"`{key}` bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
