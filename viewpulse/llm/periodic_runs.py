"""Runs of words that repeat with a fixed period.

Squares, two equal halves side by side, are caught as words are appended.  For
every power of two B, each completed block of B words has a catcher: it compares
the latest B words with its own, while they are two to four blocks further on.
Equality there means that the words may repeat with that distance as period.
Later blocks advance the comparison, and once it has lasted long enough the
squares merge into a run, which is followed to its exact ends.  The comparisons
of one block size are done for all words of a batch at once, as equality of
rolling hashes.  Hashes only propose; the words themselves decide.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.batches import pieces

LEAST_PERIODS = 4       # a run holds its period this many times ...
LEAST_WORDS = 6         # ... and has this many words
STREAK = 5              # blocks in a row that every such run makes its catchers see
PIECE_BYTES = 1 << 20   # text handled at once; a longer text is handled alone


def agreement(words: np.ndarray, period: int, at: int) -> tuple[int, int]:
    """The widest range around ``at`` in which words equal those one period on."""
    start, step = at, 64
    while start:
        low = max(0, start - step)
        apart = np.flatnonzero(words[low:start] != words[low + period:start + period])
        if len(apart):
            start = low + int(apart[-1]) + 1
            break
        start, step = low, step * 2
    end, step, last = at, 64, len(words) - period
    while end < last:
        high = min(last, end + step)
        apart = np.flatnonzero(words[end:high] != words[end + period:high + period])
        if len(apart):
            end += int(apart[0])
            break
        end, step = high, step * 2
    return start, end


def catches(prints: np.ndarray, block: int, nearest: int, places: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and periods of streaks that the catchers of one block size see.

    ``prints`` are hashes of all ``block`` words long windows.  The catcher of
    block j compares it with the windows ``nearest`` to ``nearest + places - 1``
    words further on.
    """
    rows = (len(prints) - nearest - places) // block + 1
    if rows < STREAK:
        return np.zeros(0, int), np.zeros(0, int)
    size = prints.itemsize
    later = np.lib.stride_tricks.as_strided(prints[nearest:], (rows, places), (block * size, size))
    equal = later == prints[:rows * block:block, None]
    streak = equal[STREAK - 1:].copy()
    for i in range(STREAK - 1):
        streak &= equal[i:rows - STREAK + 1 + i]
    streak[1:] &= ~equal[:rows - STREAK]                    # only where it begins
    row, place = np.nonzero(streak)
    return row * block, place + nearest


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Start, length and smallest period of all runs in a sequence of word
    numbers, by start, then period.  No text in it has over ``longest`` words."""
    room = -len(words) - np.arange(1, longest // 2 + 9)      # unequal numbers, so that the last blocks get full windows
    words = np.append(words, room)
    prints = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    runs = np.zeros((0, 3), np.int64)
    block, nearest, places = 1, 1, 1
    while nearest * LEAST_PERIODS <= longest:
        at, period = catches(prints, block, nearest, places)
        if len(runs) and len(at):
            # Within a run of a smaller period, this one is only a multiple of it.
            reach = np.maximum.accumulate(runs[:, 0] + runs[:, 1])
            before = np.searchsorted(runs[:, 0], at, "right") - 1
            new = (before < 0) | (reach[before] < at + STREAK * block + period)
            at, period = at[new], period[new]
        found = set()
        for a, q in zip(at.tolist(), period.tolist()):
            if words[a] == words[a + q]:
                start, end = agreement(words, q, a)
                if end - start + q >= max(LEAST_WORDS, LEAST_PERIODS * q):
                    found.add((start, end - start + q, q))
        if found:
            runs = np.concatenate([runs, np.array(sorted(found))])
            runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
        if nearest > 1:                                      # the first block size serves periods 1, 2 and 3
            prints = (prints[:-block] ^ (prints[:-block] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + prints[block:]
            block *= 2
        nearest, places = 2 * block, 2 * block
    return runs


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that any run repeats after its first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]


def _runs_of(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, bytes]]:
    """Number of words, runs and collapsed text of each text."""
    split = [t.split() for t in texts]                       # at ASCII white space, as these are bytes
    number = defaultdict(count().__next__).__getitem__
    # Texts follow one another, each ended by a number that occurs once.
    ends = np.cumsum([len(s) + 1 for s in split])
    words = np.empty(ends[-1], np.int64)
    for i, (s, end) in enumerate(zip(split, ends.tolist())):
        words[end - 1 - len(s):end - 1] = np.fromiter(map(number, s), np.int64, len(s))
        words[end - 1] = -1 - i
    runs = find_runs(words, max(map(len, split)))
    cuts = np.searchsorted(runs[:, 0], np.concatenate([[0], ends]))
    for i, s in enumerate(split):
        own = runs[cuts[i]:cuts[i + 1]] - [ends[i] - len(s) - 1, 0, 0]
        yield len(s), own, b" ".join(collapse(s, own) if len(own) else s)


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Runs of every whole text, and the text without their repetitions.

    Words are what ASCII white space separates, numbered from 0.  A run is a
    stretch with smallest period q (words q apart are equal) that has at least
    four periods and six words and cannot be extended.  Returns the key,
    ``n_words``, ``runs`` (array of start, length and period, by start, then
    period) and ``collapsed``: the words joined by single spaces, without those
    that any run holds after its first period.  A null text has no words;
    repeated rows and null keys each give a row; other columns are dropped.
    """
    rows = docs.select(F.col(key), F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches, size=PIECE_BYTES):
            n, runs, collapsed = zip(*_runs_of(b.column(1).to_pylist()))
            flat = np.concatenate(runs)
            offsets = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
            fields = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], fields=list(run))
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(n, pa.int64()), pa.ListArray.from_arrays(offsets, fields),
                 pa.array(collapsed, pa.binary()).cast(pa.string())], names=[key, "n_words", "runs", "collapsed"])

    return rows.mapInArrow(find, f"`{key}` {kind}, n_words bigint, "
                                 "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
