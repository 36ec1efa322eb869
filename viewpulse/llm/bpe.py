"""Byte-pair encoding and decoding as a streaming transducer.

A merge can only be influenced by text up to a fixed distance to its right.
That distance, the *lookahead* of a merge list, follows from the list alone.
The encoder therefore emits every token that ends at least the lookahead
before the end of what it has read, and forgets it: a run of any length
without a word boundary needs constant memory.  Words are encoded once and
remembered in a table of bounded size.  Decoding turns ids into bytes and
feeds them to an incremental UTF-8 state machine.
"""

from __future__ import annotations

import codecs
import heapq
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.batches import pieces

# Letters and digits that Unicode gained after version 16.0.  The vocabulary's
# word rules were fixed before, so they count as other characters there.
LATE_LETTERS = (
    "՘֋-֌࢏౜೜₏₝-₟꟎-꟏꟒꟔꟝꟢"
    "꟱꭬-꭭\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f"
    "\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3"
    "\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20"
    "\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168"
    "\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed"
    "\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    "\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)
# The word rules, for texts of Latin-1 characters only and for all others.
WORDS_LATIN = re.compile(
    r" ?[A-Za-zªµºÀ-ÖØ-öø-ÿ]+|'(?:[stmd]|re|ve|ll)| ?[0-9²³¹¼-¾]+"
    r"| ?[^\s0-9A-Za-zª²³µ¹º¼-¾À-ÖØ-öø-ÿ]+|\s+(?!\S)|\s+")
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
LATE = regex.compile(f"[{LATE_LETTERS}]")
WORDS_LATE = regex.compile(
    rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d| ?[\p{{L}}--[{LATE_LETTERS}]]+| ?[\p{{N}}--[{LATE_LETTERS}]]+"
    rf"| ?(?:[^\s\p{{L}}\p{{N}}]|[{LATE_LETTERS}])+|\s+(?!\S)|\s+")
# A word never continues over the change from a visible character to a space.
BREAK = regex.compile(r"(?<=\S)(?=\s)")

NEVER = 1 << 60         # rank of a pair that no merge joins
LONG_WORD = 64          # bytes; longer runs are streamed, not remembered
KNOWN_WORDS = 400_000   # words remembered per Python worker
BLOCK = 1 << 18         # characters split into words at a time


def byte_letters() -> dict[str, int]:
    """The printable stand-in that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def word_rules(text: str):
    """The quickest of the equivalent word patterns that fits the text."""
    try:
        text.encode("latin-1")
        return WORDS_LATIN
    except UnicodeEncodeError:
        return WORDS_LATE if LATE.search(text) else WORDS


class MergeList:
    """Merges of a vocabulary file, in order, over token ids."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        size = 1 + max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])])
        self.bytes: list[bytes] = [b""] * size
        for token, i in vocab.items():
            self.bytes[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        self.whole: dict[str, int] = {}
        for t in spec["added_tokens"]:
            if t["single_word"] or t["lstrip"] or t["rstrip"]:
                raise ValueError(f"added token {t['content']!r} has rules that are not supported")
            self.whole[t["content"]] = t["id"]
            self.bytes[t["id"]] = t["content"].encode()
        self.start = [0] * 256
        for c, b in letters.items():
            self.start[b] = vocab[c]
        self.size = size
        pairs = [p if isinstance(p, list) else p.split(" ") for p in spec["model"]["merges"]]
        self.made = [vocab[left + right] for left, right in pairs]
        self.rank: dict[int, int] = {}
        for rank, (left, right) in enumerate(pairs):
            self.rank.setdefault(vocab[left] * size + vocab[right], rank)
        self.lookahead = self._lookahead()

    def _lookahead(self) -> int:
        """Bytes right of a token's end that can still change the token.

        ``reach[t]`` is that distance for the forming of token t.  A merge
        (x, y) depends on the forming of x and y, and on earlier merges that
        could take x or y away: (y, z) to the right, (w, x) to the left.
        Merges are visited in order, so all earlier ones are known.
        """
        reach, taken_right, taken_left = ([0] * self.size for _ in range(3))
        for key, rank in self.rank.items():
            made = self.made[rank]
            x, y = divmod(key, self.size)
            n = len(self.bytes[y])
            r = max(0, reach[y], taken_right[y], taken_left[y],
                    max(reach[x], taken_left[x], taken_right[x]) - n)
            reach[made] = max(reach[made], r)
            taken_right[x] = max(taken_right[x], n + r)
            taken_left[y] = max(taken_left[y], r)
        return max(map(max, zip(reach, taken_right, taken_left)), default=0)


class Encoder(dict):
    """Maps words to their ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, merges: MergeList):
        super().__init__()
        self.m = merges
        self.packed = [i.to_bytes(4, "little") for i in range(merges.size)]
        self.special = regex.compile("(" + "|".join(map(regex.escape, merges.whole)) + ")") if merges.whole else None

    def __missing__(self, word: str) -> bytes:
        data = word.encode("utf-8")
        if len(data) > LONG_WORD:
            return b"".join(self.stream([data]))
        ids = b"".join(map(self.packed.__getitem__, self.merge(data)))
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def merge(self, data: bytes) -> list[int]:
        """Apply all merges to a short run: the earliest rule first, left to right."""
        m = self.m
        ids, rank, made, size = [m.start[b] for b in data], m.rank.get, m.made, m.size
        ranks = [rank(a * size + b, NEVER) for a, b in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < NEVER:
            i = ranks.index(best)
            ids[i] = new = made[best]
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank(ids[i - 1] * size + new, NEVER)
            if i < len(ranks):
                ranks[i] = rank(new * size + ids[i + 1], NEVER)
        return ids

    def merge_long(self, data: bytes) -> list[int]:
        """As :meth:`merge`, with a heap of candidate merges for long runs."""
        m, n = self.m, len(data)
        ids, rank, size = [m.start[b] for b in data], m.rank.get, m.size
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(ids, ids[1:])) if (r := rank(a * size + b)) is not None]
        heapq.heapify(heap)
        while heap:
            r, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = m.made[r], -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and (right := after[left]) < n:
                    a, b = ids[left], ids[right]
                    if (r := rank(a * size + b)) is not None:
                        heapq.heappush(heap, (r, left, a, b))
        return [i for i in ids if i >= 0]

    def stream(self, chunks: Iterator[bytes]) -> Iterator[bytes]:
        """Encode one unbroken run given in chunks, emitting tokens once stable."""
        held, hold = b"", self.m.lookahead
        for chunk in chunks:
            for at in range(0, len(chunk), step := 4 * hold + 4096):
                held += chunk[at:at + step]
                stable, out = len(held) - hold, []
                if stable <= 0:
                    continue
                used = 0
                for i in self.merge_long(held):
                    if used + len(self.m.bytes[i]) > stable:
                        break
                    used += len(self.m.bytes[i])
                    out.append(self.packed[i])
                held = held[used:]
                yield b"".join(out)
        yield b"".join(map(self.packed.__getitem__, self.merge_long(held)))

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, split into words block by block."""
        out = []
        for part in self.special.split(text) if self.special else [text]:
            if part in self.m.whole:
                out.append(self.packed[self.m.whole[part]])
                continue
            words = word_rules(part)
            at = 0
            while at < len(part):
                end = len(part)
                if end - at > BLOCK and (cut := BREAK.search(part, at + BLOCK)):
                    end = cut.start()
                out.extend(map(self.__getitem__, words.findall(part[at:end])))
                at = end
        return b"".join(out)


def decode_ids(table: list[bytes], ids: np.ndarray, block: int = 1 << 16) -> str:
    """Text of a token sequence; bytes that form no character become U+FFFD."""
    state = codecs.getincrementaldecoder("utf-8")("replace")
    blocks = (b"".join(map(table.__getitem__, ids[a:a + block].tolist())) for a in range(0, len(ids), block))
    return "".join([*map(state.decode, blocks), state.decode(b"", True)])


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """The text of a vocabulary file in ``folder`` (default: $TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


_ready: dict[int, Encoder] = {}


def _encoder(vocabulary: str) -> Encoder:
    """The encoder of this Python worker; built once for all its tasks."""
    key = hash(vocabulary)
    if key not in _ready:
        _ready.clear()
        _ready[key] = Encoder(MergeList(vocabulary))
    return _ready[key]


def encode_and_decode(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns the key, ``n_tokens``, ``token_ids`` (little-endian unsigned 32-bit
    integers) and ``decoded``.  A null text counts as empty: no ids, empty
    text.  Repeated rows give repeated results; other columns are dropped.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # one vocabulary file, a few MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for piece in pieces(batches):
            ids = [encoder.encode(t) if t else b"" for t in piece.column(1).to_pylist()]
            decoded = [decode_ids(encoder.m.bytes, np.frombuffer(i, "<u4")) for i in ids]
            yield pa.RecordBatch.from_arrays(
                [piece.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()),
                 pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                names=[key, "n_tokens", "token_ids", "decoded"])

    rows = docs.select(F.col(key), F.col(text).cast("string").alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, n_tokens bigint, token_ids binary, decoded string")
