"""Byte-level BPE over overlapping chunks.

A text is cut into chunks that overlap a little, and Spark spreads the chunks
over its tasks.  Each is split into pre-tokens on its own.  A chunk that starts
in the middle of a word soon falls into step with its predecessor: where both
see the same boundary, the later chunk takes over.  The pieces between such
stitches hold whole pre-tokens, so they are encoded separately.  A pre-token
longer than a chunk finds no stitch, and its chunks are joined again.
Decoding concatenates the raw bytes of the tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cached_property, lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.llm.batches import pieces

# The vocabulary's split pattern.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 1 << 15         # characters that a chunk starts after its predecessor
OVERLAP = 256           # characters that it reads of its successor
# White space before a visible character, but for its last character, is one
# pre-token.  The library cannot split such runs when they are very long.
LONG_SPACE = regex.compile(r"\s{10000,}(?!\S)")


class Encoder:
    """Ranks of a vocabulary, ready to encode and decode."""

    def __init__(self, vocabulary: str):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, vocabulary.splitlines())}
        self.words = self._encoding(PATTERN)

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def whole(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s:.+)")

    def encode(self, piece: str) -> list[int]:
        ids, at = [], 0
        for space in LONG_SPACE.finditer(piece) if len(piece) >= 10_000 else ():
            ids += self.words.encode_ordinary(piece[at:space.start()]) + self.whole.encode_ordinary(space.group())
            at = space.end()
        return ids + self.words.encode_ordinary(piece[at:])


@lru_cache(1)
def encoder(vocabulary: str) -> Encoder:
    """The encoder of this Python worker, built once."""
    return Encoder(vocabulary)


def boundaries(chunk: str, pattern=regex.compile(PATTERN)) -> list[int]:
    """Ends of pre-tokens where white space follows a visible character: pieces
    that end there are split as if the text went on."""
    ends = (m.end() for m in pattern.finditer(chunk))
    return [e for e in ends if e < len(chunk) and chunk[e].isspace() and not chunk[e - 1].isspace()]


def cut(texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Pieces of the texts in column ``text``, whose ``key`` may repeat.

    Returns ``key``, ``digest`` (of the text), ``copies`` (rows that are equal),
    ``piece`` (its number) and ``text``.
    """
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Boundaries in the part that a chunk shares with its predecessor, and in
        # the part it shares with its successor, counted from that part's start.
        for b in batches:
            found = [boundaries(t) for t in b["chunk"].to_pylist()]
            head = pa.array([[e for e in f if e < overlap] for f in found], pa.list_(pa.int32()))
            tail = pa.array([[e - chunk for e in f if e >= chunk] for f in found], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*b.columns, head, tail], names=[*b.schema.names, "head", "tail"])

    by = ["key", "digest"]
    last = F.greatest(F.ceil((F.length("text") - overlap) / chunk).cast("int"), F.lit(1)) - 1
    chunks = (texts.withColumn("digest", F.sha2("text", 256)).withColumn("part", F.explode(F.sequence(F.lit(0), last)))
              .select(*by, "part", F.substring("text", F.col("part") * chunk + 1, F.lit(chunk + overlap)).alias("chunk"))
              .groupBy(*by, "part").agg(F.first("chunk").alias("chunk"), F.count("*").alias("copies")))
    marked = chunks.mapInArrow(mark, chunks.schema.simpleString()[7:-1].replace(":", " ")
                               + ", head array<int>, tail array<int>")
    order = Window.partitionBy(*by).orderBy("part")
    # The first shared boundary; the first chunk starts its text.
    stitch = F.when(F.col("part") == 0, 0).otherwise(
        F.array_min(F.array_intersect("head", F.lag("tail").over(order))))
    starts = marked.withColumn("stitch", stitch)
    ends = F.when(F.lead("part").over(order).isNull(), F.length("chunk")).otherwise(
        chunk + F.coalesce(F.lead("stitch").over(order), F.lit(0)))
    begin = F.coalesce("stitch", F.lit(0))
    stretches = starts.select(*by, "copies", "part", F.count("stitch").over(order).alias("piece"),
                              F.substring("chunk", begin + 1, ends - begin).alias("text"))
    return (stretches.groupBy(*by, "copies", "piece").agg(F.sort_array(F.collect_list(F.struct("part", "text"))).alias("parts"))
            .select(*by, "copies", "piece", F.array_join("parts.text", "").alias("text")))


def encode_and_decode(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text",
                      chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Encode every whole text and decode the ids again.

    ``vocabulary`` is the text of a rank file.  Returns the key, ``token_ids``
    (array<int>) and ``decoded`` (binary).  A null text counts as empty: no
    ids, no bytes.  Repeated rows and null keys each give a row; other columns
    are dropped.  Texts of up to one chunk are a single piece and stay where
    they are read; only the chunks of longer texts are shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)       # one vocabulary file, about a MB
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = encoder(shared.value)
        for b in pieces(batches, text=-1):
            ids = [ready.encode(t) for t in b["text"].to_pylist()]
            decoded = pa.array(map(ready.words.decode_bytes, ids), pa.binary())
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(ids, pa.list_(pa.int32())), decoded],
                                             names=[*b.schema.names[:-1], "token_ids", "decoded"])

    coded = "token_ids array<int>, decoded binary"
    one_chunk = F.length("text") <= chunk + overlap
    short = rows.where(one_chunk).mapInArrow(encode, f"key {kind}, {coded}")
    joined = (cut(rows.where(~one_chunk), chunk, overlap)
              .mapInArrow(encode, f"key {kind}, digest string, copies bigint, piece bigint, {coded}")
              .groupBy("key", "digest", "copies").agg(F.sort_array(F.collect_list(F.struct("piece", "token_ids", "decoded"))).alias("p"))
              .select("key", F.flatten("p.token_ids").alias("token_ids"),
                      F.expr("aggregate(p.decoded, X'', (a, b) -> a || b)").alias("decoded"), "copies")
              .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))))
    return short.unionByName(joined.drop("copies", "copy")).withColumnRenamed("key", key)
