"""Credentials in texts: fixed patterns, and strings that look random.

Two character Markov models, one of random strings and one of ordinary
identifiers, score every long token.  A token whose log-likelihood ratio
speaks clearly for the random model is reported next to the pattern matches.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.batches import pieces
from viewpulse.llm.samples import sampled_texts

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
VALUE_LEAST = 6                          # characters of an assigned value

TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")          # long enough to judge
IDENTIFIER = re.compile(r"[A-Za-z0-9+/_=-]{8,}")
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CODE = np.full(128, len(LETTERS), np.int64)
CODE[[ord(c) for c in LETTERS]] = np.arange(len(LETTERS))
LEAN = 50.0                              # transitions' worth of the single-character distribution
CLEAR = 12.0                             # log-likelihood ratio of a reported token

SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
SPANS_SQL = "array<struct<kind:string,start:int,end:int>>"


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the pattern matches of a text, in that order."""
    found = []
    low = text.lower()
    if any(w in low for w in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= VALUE_LEAST]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _pairs(token: str) -> np.ndarray:
    """Codes of neighbouring characters, one number per pair."""
    code = CODE[np.frombuffer(token.encode("ascii"), np.uint8)]
    return code[:-1] * (len(LETTERS) + 1) + code[1:]


def fit_ratio(random: list[str], ordinary: list[str]) -> np.ndarray:
    """Log-likelihood ratio of each character pair, random against ordinary.

    Rare transitions lean on how common their second character is.
    """
    size = len(LETTERS) + 1
    logs = []
    for tokens in (random, ordinary):
        codes = np.concatenate([_pairs(t) for t in tokens] or [np.zeros(0, np.int64)])
        counts = np.bincount(codes, minlength=size * size).reshape(size, size)
        alone = counts.sum(0) + 0.5
        counts = counts + LEAN * alone / alone.sum()
        logs.append(np.log(counts / counts.sum(1, keepdims=True)))
    return (logs[0] - logs[1]).ravel()


def matched_identifiers(text: str) -> list[str]:
    """What the pattern matches of a text hold, keywords left out."""
    values = (ASSIGN.match(text, start)[2] if kind == 0 else text[start:end] for start, kind, end in pattern_spans(text))
    return [t for value in values for t in IDENTIFIER.findall(value)]


def learn_ratio(random: set[str], texts: list[str]) -> np.ndarray | None:
    """Fit both models: ``random`` holds matched values; tokens outside of
    matches that several texts hold are ordinary ones."""
    ordinary = Counter()
    for text in texts:
        rest, at = [], 0
        for start, _, end in pattern_spans(text):
            rest.append(text[at:max(start, at)])
            at = max(at, end)
        ordinary.update(set(IDENTIFIER.findall(" ".join([*rest, text[at:]]))))
    ordinary = {t for t, n in ordinary.items() if n > 1} - random
    return fit_ratio(sorted(random), sorted(ordinary)) if random and ordinary else None


def all_spans(text: str, ratio: np.ndarray | None) -> list[tuple[int, int, int]]:
    """Pattern matches, and random-looking tokens that touch none of them."""
    spans = pattern_spans(text)
    if ratio is None:
        return spans
    extra = [(m.start(), 3, m.end()) for m in TOKEN.finditer(text)
             if ratio[_pairs(m[0])].sum() > CLEAR
             and not any(s < m.end() and m.start() < e for s, _, e in spans)]
    return sorted(spans + extra) if extra else spans


def mask(text: str, spans: list[tuple[int, int, int]], by: str) -> str:
    """The text with every span, overlapping ones as one, replaced by ``by``."""
    out, at = [], 0
    for start, _, end in spans:
        if start >= at:
            out += [text[at:start], by]
        at = max(at, end)
    return "".join([*out, text[at:]])


def sampled_matches(rows: DataFrame, count: int, max_chars: int) -> set[str]:
    """Matched identifiers of ``count`` documents that hold any, drawn by a hash
    of their key from all ``rows`` (key, text); about ``max_chars`` characters each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found = [matched_identifiers(t or "") for t in piece.column(1).to_pylist()]
            full = [i for i, values in enumerate(found) if values]
            ends = [np.cumsum([len(t) for t in found[i]]) for i in full]
            some = [[t[:max_chars] for t in found[i][:np.searchsorted(e, max_chars) + 1]] for i, e in zip(full, ends)]
            yield pa.RecordBatch.from_arrays(
                [piece.column(0).take(pa.array(full, pa.int64())), pa.array(some, pa.list_(pa.string()))],
                names=["key", "found"])

    kind = rows.schema[0].dataType.simpleString()
    drawn = rows.mapInArrow(run, f"key {kind}, found array<string>").orderBy(F.xxhash64("key"), "key").limit(count)
    return {t for values in drawn.select("found").toArrow()["found"].to_pylist() for t in values}


def fit_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", sample: int = 4000,
                max_chars: int = 20_000) -> np.ndarray | None:
    """Learn how random strings differ from ordinary identifiers.

    The model of random strings is fitted on at most ``sample`` of all documents
    with a match, that of ordinary ones on as many of any kind, with about
    ``max_chars`` characters of each.  None if no document has a match, or no
    two drawn ones share a token.
    """
    rows = docs.select(F.col(key), F.col(text).cast("string").alias("text"))
    return learn_ratio(sampled_matches(rows, sample, max_chars), sampled_texts(docs, sample, max_chars, key, text))


def search_secrets(docs: DataFrame, ratio: np.ndarray | None, key: str = "doc_id", text: str = "text",
                   masked_by: str = "[SECRET]") -> DataFrame:
    """Secrets in every whole text, by the patterns and what ``fit_secrets`` learned.

    Returns the key (of any type, such as a struct of other columns), ``spans``
    (kind, start and exclusive end in characters, by start) and ``masked``, the
    text without them, null where nothing was found.  A null text counts as empty.
    """
    rows = docs.select(F.col(key), F.col(text).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            texts = [t or "" for t in piece.column(1).to_pylist()]
            found = [all_spans(t, ratio) for t in texts]
            named = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans] for spans in found]
            masked = [mask(t, spans, masked_by) if spans else None for t, spans in zip(texts, found)]
            yield pa.RecordBatch.from_arrays(
                [piece.column(0), pa.array(named, SPANS), pa.array(masked, pa.string())],
                names=[key, "spans", "masked"])

    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, spans {SPANS_SQL}, masked string")


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 sample: int = 4000, max_chars: int = 20_000, masked_by: str = "[SECRET]") -> DataFrame:
    """Learn from the documents and search them: see ``fit_secrets`` and ``search_secrets``."""
    return search_secrets(docs, fit_secrets(docs, key, text, sample, max_chars), key, text, masked_by)
