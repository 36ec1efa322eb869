"""Toxic spans and document scores from a random field over words.

Labels exist for documents, not for words.  The words of toxic documents that
hardly occur elsewhere, or share their beginning with such words, give the
labelled tokens from which the field is trained.  Most words of a text carry
no evidence at all: a run of them is crossed in one step by a power of the
field's step matrix, which gives the same marginals as visiting each word.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.llm import crf
from viewpulse.llm.batches import pieces
from viewpulse.llm.samples import labelled_texts

SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6)            # lengths of word beginnings that count as evidence
LEAST = 3                    # different neighbours needed to learn a word or beginning
NEAR = 1.0                   # words this close to a toxic document's strongest evidence are labelled toxic
WINDOW = 40                  # words per training sequence
KNOWN_WORDS = 400_000        # words remembered per Python worker
FIELD_WORDS = 300_000        # words of each class from which the field is trained
GAPS = 512                   # steps over plain words converge long before this many


def lowered(text: str) -> str:
    """The text in lower case, character by character in the same place: only
    one letter, a capital I with a dot, would become two."""
    return text.replace("\u0130", "i").lower()


def words_of(text: str) -> list[str]:
    return WORD.findall(lowered(text))


def _signs(word: str) -> list[str]:
    """A word's own text and its beginnings, which tell inflected forms of one stem."""
    return [word + " ", *(word[:n] for n in STEMS if len(word) >= n)]


def learn_evidence(texts: list[str], labels: np.ndarray) -> dict[str, float]:
    """Log odds of signs that speak for toxic documents.

    A word counts once per different preceding word, so that copies of one
    document do not add up.
    """
    counts, total = (Counter(), Counter()), [1, 1]
    for y in (1, 0):
        pairs = set()
        for words in (words_of(t) for t, label in zip(texts, labels) if label == y):
            pairs.update(zip(["", *words], words))
        total[y] += len(pairs)
        for word, n in Counter(w for _, w in pairs).items():
            for sign in _signs(word):
                if y or sign in counts[1]:
                    counts[y][sign] += n
    odds = {s: float(np.log((n + 0.1) / total[1] * total[0] / (counts[0][s] + 0.5)))
            for s, n in counts[1].items() if n >= LEAST}
    return {s: v for s, v in odds.items() if v > 1}


@dataclass
class ToxicWords:
    """The trained field and its evidence."""

    evidence: dict[str, float]
    chain: crf.Chain
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def __getstate__(self):
        return {**self.__dict__, "known": {}}

    def odds(self, words: list[str]) -> np.ndarray:
        """Strongest evidence of each lower-case word; 0 for plain words."""
        found = list(map(self.known.get, words))
        if None in found:
            if len(self.known) > KNOWN_WORDS:
                self.known.clear()
            for i, v in enumerate(found):
                if v is None:
                    word = words[i]
                    found[i] = self.known[word] = max([self.evidence.get(s, 0.0) for s in _signs(word)])
        return np.array(found, float)

    def emissions(self, odds: np.ndarray) -> np.ndarray:
        return self.chain.emissions(word_features(odds))

    def marginals(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words with evidence: how many each text has, their places and probabilities."""
        places, odds, gaps, tails = [], [], [], []
        for text in texts:
            values = self.odds(words_of(text))
            at = np.flatnonzero(values)
            places.append(at)
            odds.append(values[at])
            gaps.append(np.minimum(np.diff(at, prepend=-1) - 1, GAPS))
            tails.append(min(len(values) - 1 - at[-1], GAPS) if len(at) else 0)
        lengths = np.array([len(p) for p in places], np.int64)
        if not lengths.any():
            return lengths, np.zeros(0, np.int64), np.zeros(0)
        emissions, gap, full = self.emissions(np.concatenate(odds)), np.concatenate(gaps), np.flatnonzero(lengths)
        ends = np.cumsum(lengths)[full]
        starts = ends - lengths[full]
        over, before, after = self._plain_runs()
        emissions[starts] += before[gap[starts]]
        emissions[ends - 1] += after[np.array(tails)[full]]
        forward, backward = crf.messages(emissions, lengths, over[:, :, gap])
        return lengths, np.concatenate(places), crf.probability(forward + backward)

    def _plain_runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For 0 to GAPS plain words: the log potentials of crossing them, and the
        log odds that they lend to the next word from a text's start, and to the
        previous word from its end."""
        steps, plain = self.chain.steps, float(self.emissions(np.zeros(1))[0])
        over, before, after = [steps], [0.0], [0.0]
        for _ in range(GAPS):
            paths = over[-1][:, :, None] + np.array([0.0, plain])[None, :, None] + steps[None]
            paths = np.logaddexp(paths[:, 0], paths[:, 1])
            over.append(paths - paths.max())
            before.append(float(crf.step(steps, plain + before[-1])))
            after.append(float(crf.step(steps.T, plain + after[-1])))
        return np.stack(over, axis=2), np.array(before), np.array(after)


def word_features(odds: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(odds)), odds / 5, (odds / 5) ** 2])


def fit_words(texts: pa.Array, labels: pa.Array) -> ToxicWords:
    """Learn evidence and field from documents labelled toxic (1) or not (0)."""
    y = labels.to_numpy(zero_copy_only=False).astype(float)
    texts = texts.to_pylist()
    model = ToxicWords(learn_evidence(texts, y), crf.Chain(np.array([-8.0, 0, 0]), np.zeros((2, 2))))
    if not y.any():
        return model
    odds, marks, lengths = [], [], []
    rows, used = np.random.default_rng(0).permutation(len(texts)), Counter()
    for text, toxic in ((texts[i], y[i]) for i in rows):
        if used[toxic] > FIELD_WORDS:
            continue
        values = model.odds(words_of(text))
        used[toxic] += len(values)
        odds.append(values)
        marks.append((values > max(values.max(initial=0) - NEAR, 1)) & bool(toxic))
        lengths += [min(WINDOW, len(values) - at) for at in range(0, len(values), WINDOW)]
    model.chain = crf.fit(word_features(np.concatenate(odds)), np.concatenate(marks).astype(float),
                          np.array(lengths), decay=1e-6)
    return model


def toxic_scores(docs: DataFrame, training: DataFrame, labels: DataFrame, label: str = "toxic",
                 key: str = "doc_id", text: str = "text", per_class: int = 1000,
                 max_chars: int = 20_000) -> DataFrame:
    """Score every whole text by the probability of its most toxic word.

    The field is fitted on at most ``per_class`` labelled documents of each
    class, on ``max_chars`` characters in a row of longer ones.  Returns the key, ``score``
    and ``spans``: start and end (exclusive, in characters) of the words that
    are toxic with a probability of 0.5 or more.  A null or empty text, and
    every text if no toxic document is labelled, scores 0.
    """
    model = fit_words(*labelled_texts(training, labels, label, per_class, max_chars, key, text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            texts = [t or "" for t in piece.column(1).to_pylist()]
            lengths, places, p = model.marginals(texts)
            score, spans = np.zeros(len(texts)), [[] for _ in texts]
            row = np.repeat(np.arange(len(texts)), lengths)
            np.maximum.at(score, row, p)
            hits = defaultdict(set)
            for i, at in zip(row[p >= 0.5].tolist(), places[p >= 0.5].tolist()):
                hits[i].add(at)
            for i, at in hits.items():
                found = WORD.finditer(lowered(texts[i]))
                spans[i] = [{"start": m.start(), "end": m.end()} for n, m in enumerate(found) if n in at]
            yield pa.RecordBatch.from_arrays(
                [piece.column(0), pa.array(score), pa.array(spans, SPANS)], names=[key, "score", "spans"])

    rows = docs.select(F.col(key), F.col(text).cast("string").alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, score double, spans array<struct<start:int,end:int>>")
