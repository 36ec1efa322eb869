"""Document quality from a random field over lines.

Every line is labelled good or bad from its own byte statistics and those of
its neighbours.  The probabilities of a document's lines to be good, weighted by
their length, make its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.llm import crf
from viewpulse.llm.batches import flat_bytes, pieces
from viewpulse.llm.samples import labelled_texts

NEWLINE, SPACE = 10, 32
KINDS = ("upper", "lower", "digit", "space", "stop", "sign", "wide")


def _byte_kinds() -> np.ndarray:
    """Which of the byte kinds each byte belongs to."""
    kind = np.full(256, KINDS.index("sign"))
    for name, chars in (("upper", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), ("lower", b"abcdefghijklmnopqrstuvwxyz"),
                        ("digit", b"0123456789"), ("space", b" \t\r\n"), ("stop", b".,;:'\"()-?"),
                        ("wide", bytes(range(128, 256)))):
        kind[list(chars)] = KINDS.index(name)
    return kind.astype(np.uint8)


BYTE_KIND = _byte_kinds()
# A number per byte; a word's sum tells whether it repeats the word before it.
BYTE_CODE = ((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int64)
OWN = len(KINDS) + 4
WIDTH = 1 + 2 * OWN


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte length of every line, and the number of lines per text.

    An empty text has one empty line.
    """
    data, offsets = flat_bytes(texts)
    breaks = np.flatnonzero(data == NEWLINE)
    starts = np.union1d(offsets[:-1][np.diff(offsets) > 0], breaks[~np.isin(breaks + 1, offsets)] + 1)
    empty = np.flatnonzero(np.diff(offsets) == 0)
    lines = np.diff(np.searchsorted(starts, offsets))
    if len(starts):
        own = _statistics(data, starts)
    else:
        own = np.zeros((0, OWN))
    length = np.diff(np.append(starts, len(data)))
    where = np.cumsum(lines)[empty] if len(empty) else empty
    own, length = np.insert(own, where, 0, axis=0), np.insert(length, where, 0)
    lines = np.where(lines == 0, 1, lines)
    ends = np.cumsum(lines)
    before, after = np.arange(len(own)) - 1, np.arange(len(own)) + 1
    before[ends - lines] += 1                                   # the first and last lines have themselves
    after[ends - 1] -= 1
    around = (own[before] + own[after]) / 2
    return np.hstack([np.ones((len(own), 1)), own, around]), length, lines


def _statistics(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Shares of byte kinds, repeated words, word length and line length."""
    n = np.diff(np.append(starts, len(data))).astype(float)
    kinds = BYTE_KIND[data]
    shares = [np.add.reduceat(kinds == k, starts, dtype=np.int64) / n for k in range(len(KINDS))]
    gap = data <= SPACE
    first = ~gap
    first[1:] &= gap[:-1]
    first[starts] = ~gap[starts]
    words = np.flatnonzero(first)
    line = np.searchsorted(starts, words, side="right") - 1
    count = np.bincount(line, minlength=len(starts))
    code = np.add.reduceat(np.where(gap, 0, BYTE_CODE[data]), words) if len(words) else np.zeros(0)
    same = (code[1:] == code[:-1]) & (line[1:] == line[:-1])
    short = np.diff(np.append(words, len(data))) <= 2           # a lone character and its space
    some = np.maximum(count, 1)
    return np.column_stack([
        *shares, np.bincount(line[1:][same], minlength=len(starts)) / some,
        np.bincount(line[short], minlength=len(starts)) / some,
        np.minimum(n / some, 40) / 10, np.log1p(n) / 10])


@dataclass
class LineModel:
    """The field over lines, how a mean line probability becomes a document
    score, and the score of a text without lines."""

    chain: crf.Chain
    scale: np.ndarray
    empty: float

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Length-weighted mean probability, byte length, lines and bad lines per text."""
        features, length, lines = line_features(texts)
        forward, backward = crf.messages(self.chain.emissions(features), lines, self.chain.steps)
        good = crf.probability(forward + backward)
        starts = np.cumsum(lines) - lines
        total = np.add.reduceat(length, starts)
        return (np.add.reduceat(good * length, starts) / np.maximum(total, 1), total,
                lines.astype(np.int64), np.add.reduceat((good < 0.5).astype(np.int64), starts))

    def score(self, mean: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.where(total > 0, crf.probability(self.scale[0] + self.scale[1] * mean), self.empty)


def fit_lines(texts: pa.Array, labels: pa.Array) -> LineModel:
    """Learn the field from whole documents: their lines take the document's label."""
    y = labels.to_numpy(zero_copy_only=False).astype(float)
    if not len(y):
        return LineModel(crf.Chain(np.zeros(WIDTH), np.zeros((2, 2))), np.zeros(2), 0.5)
    features, _, lines = line_features(texts)
    model = LineModel(crf.fit(features, np.repeat(y, lines), lines), np.zeros(2), float(y.mean()))
    mean = model.read(texts)[0]
    balance = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
    for _ in range(30):                       # Newton steps of a logistic curve over the mean
        x = np.column_stack([np.ones(len(y)), mean])
        p = crf.probability(x @ model.scale)
        curve = (x * (balance * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        model.scale = model.scale + np.linalg.solve(curve, x.T @ (balance * (y - p)) - 1e-2 * model.scale)
    return model


def quality_scores(docs: DataFrame, training: DataFrame, labels: DataFrame, label: str = "quality",
                   key: str = "doc_id", text: str = "text", per_class: int = 1500,
                   max_chars: int = 20_000) -> DataFrame:
    """Score every whole text: 1 for good lines throughout, 0 for bad ones.

    The field is fitted on at most ``per_class`` labelled documents of each
    class, on ``max_chars`` characters in a row of longer ones.  Returns the key, ``score``,
    ``n_lines`` and ``n_bad_lines``.  A null or empty text scores the share of
    good documents; without labels every score is 0.5.
    """
    model = fit_lines(*labelled_texts(training, labels, label, per_class, max_chars, key, text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            mean, total, lines, bad = model.read(piece.column(1))
            yield pa.RecordBatch.from_arrays(
                [piece.column(0), pa.array(model.score(mean, total)), pa.array(lines), pa.array(bad)],
                names=[key, "score", "n_lines", "n_bad_lines"])

    rows = docs.select(F.col(key), F.col(text).cast("string").alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, score double, n_lines bigint, n_bad_lines bigint")
