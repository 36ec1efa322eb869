"""Conversations as training text with a loss mask.

The formatted text of many turns is put together column by column: segment
lengths give cumulative offsets, offsets give scatter indices, and headers,
contents and ends are copied into one preallocated buffer, which then becomes
an Arrow string column without another copy.

A turn reads ``<|turn|>role``, a line break, the text, ``<|end|>`` and a line
break.  Control strings of this and other common templates inside a text get
a backslash after their first character, which reading back removes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.batches import flat_bytes

TURN, END = "<|turn|>", "<|end|>\n"
CONTROL = r"\||/?s>|/?INST\]|<?/?SYS>"                 # what may follow the opening < or [
ESCAPE = rf"(<|\[)(\\*)({CONTROL})"
UNESCAPE = re.compile(rf"(<|\[)\\(\\*)({CONTROL})")
READ = re.compile(re.escape(TURN) + r"([^\n]*)\n(.*?)" + re.escape(END), re.DOTALL)

LOSS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def interleave(columns: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Join byte columns row by row into one buffer.

    Each column is its bytes and row offsets.  Returns the buffer and, for
    each column, where its rows start in it.
    """
    lengths = np.stack([np.diff(offsets) for _, offsets in columns], axis=1)
    ends = np.cumsum(lengths).reshape(lengths.shape)
    starts = ends - lengths
    out = np.empty(int(lengths.sum()), np.uint8)
    for (data, offsets), start, n in zip(columns, starts.T, lengths.T):
        out[np.arange(len(data)) + np.repeat(start - offsets[:-1], n)] = data
    return out, list(starts.T)


def format_turns(keys: pa.Array, roles: pa.Array, texts: pa.Array, learned: str) -> list[pa.Array]:
    """Key, number of turns, formatted text and loss spans of whole conversations."""
    roles = pc.fill_null(roles, "").dictionary_encode()
    heads = pa.array([f"{TURN}{quote(r, safe=' ')}\n" for r in roles.dictionary.to_pylist()], pa.string())
    content = pc.replace_substring_regex(pc.fill_null(texts, ""), ESCAPE, r"\1\\\2\3")
    columns = [flat_bytes(heads.take(roles.indices)), flat_bytes(content), flat_bytes(pa.array([END] * len(keys)))]
    data, (turn, text, end) = interleave(columns)
    values = keys.to_numpy(zero_copy_only=False)
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    bounds = np.append(turn[first], len(data))
    formatted = pa.StringArray.from_buffers(len(first), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data))
    row = np.searchsorted(first, np.arange(len(values)), side="right") - 1
    own = np.flatnonzero(pc.equal(pc.cast(roles, pa.string()), learned).to_numpy(zero_copy_only=False))
    spans = pa.StructArray.from_arrays(
        [pa.array(text[own] - bounds[row[own]]), pa.array(end[own] - bounds[row[own]])], fields=list(LOSS.value_type))
    upto = np.searchsorted(row[own], np.arange(len(first) + 1)).astype(np.int32)
    return [keys.take(pa.array(first)), pa.array(np.diff(np.append(first, len(values))).astype(np.int64)),
            formatted, pa.ListArray.from_arrays(pa.array(upto), spans, type=LOSS)]


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that none cuts the rows of one key (first column)."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column(0)
        last = pc.index(key, key[-1]).as_py()                   # where the batch's last key begins
        if held and (last or key[0] != held[-1].column(0)[-1]):
            cut = last if key[0] == held[-1].column(0)[-1] else 0
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, batch, last = [], batch.slice(cut), last - cut
        if last:
            yield pa.Table.from_batches([batch.slice(0, last)])
            batch = batch.slice(last)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def format_conversations(turns: DataFrame, key: str = "conv_id", order: str = "turn", role: str = "role",
                         text: str = "text", learned: str = "assistant") -> DataFrame:
    """One training text per conversation, its turns in order.

    Returns the key, ``n_turns``, ``formatted`` and ``loss``: the byte spans
    of the texts whose role is ``learned``.  Turns of equal number are ordered
    by role and text; null texts and roles count as empty.  Rows without a key
    belong to no conversation and are left out.  Sorted rows are streamed, so
    a task holds one conversation and one batch at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            columns = [c.combine_chunks() for c in table.columns]
            yield pa.RecordBatch.from_arrays(format_turns(*columns, learned), names=[key, "n_turns", "formatted", "loss"])

    rows = turns.select(F.col(key).alias("key"), F.col(order).alias("turn"),
                        F.col(role).cast("string").alias("role"), F.col(text).cast("string").alias("text"))
    rows = (rows.where("key IS NOT NULL").repartition("key").sortWithinPartitions("key", "turn", "role", "text")
            .select("key", "role", "text"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(
        run, f"`{key}` {kind}, n_turns bigint, formatted string, loss array<struct<start:bigint,end:bigint>>")


def unescape(text: str) -> str:
    return UNESCAPE.sub(r"\1\2\3", text)


def read_conversations(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """Turns and learned texts, read back from formatted conversations.

    Returns the key, ``turns`` (role and text of each) and ``learned``, the
    unescaped text under the loss mask.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            turns, learned = [], []
            for text, loss in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                turns.append([{"role": unquote(r), "text": unescape(t)} for r, t in READ.findall(text)])
                data = text.encode("utf-8")
                learned.append("".join(unescape(data[s["start"]:s["end"]].decode("utf-8")) for s in loss))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(turns, kind), pa.array(learned, pa.string())],
                                             names=[key, "turns", "learned"])

    rows = formatted.select(key, "formatted", "loss")
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, turns array<struct<role:string,text:string>>, learned string")
