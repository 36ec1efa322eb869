"""Approximate nearest neighbours by an adaptive scan over dimensions.

Vectors are rotated at random, so that a few leading dimensions estimate the
whole distance.  Every query is first compared with a small sample of the
vectors, which gives it a bar: the score that a neighbour must reach.  It is
then sent to the lists that may hold better ones.  There, candidates are read
in blocks of columns; after every block a hypothesis test abandons those whose
partial distance already rules out reaching the bar.  The number of lists grows
with the table.  Equal vectors are searched once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.llm.batches import stored

SAMPLE = 20_000          # vectors from which lists are learned
TRIALS = 200             # of these, queries that set the number of probed lists
RECALL = 0.97            # share of true neighbours that the probed lists must hold for the trials
FIRST = 2_048            # vectors that every query is compared with
LIST = 4_096             # vectors that a list should hold; with over 10 million, lists get longer
SHARE = 16_384           # vectors of a list that one task scans at most
QUERIES = 32_768         # queries that one task answers at most
COLUMNS = 16             # dimensions read between two tests
DOUBT = 2.1              # width of the tests, in standard deviations
FEW = 0.05               # share of pairs below which they are followed one by one


@dataclass
class Lists:
    """Centres of the inverted lists, how many of them to probe, and the rotation."""

    centres: np.ndarray
    probes: int
    rotation: np.ndarray

    def assign(self, x: np.ndarray) -> np.ndarray:
        return np.argmin((self.centres ** 2).sum(1) - 2 * x @ self.centres.T, axis=1)

    def order(self, q: np.ndarray) -> np.ndarray:
        return np.argsort(-(q @ self.centres.T), axis=1, kind="stable")


def learn_lists(x: np.ndarray, count: int, k: int, seed: int = 7) -> Lists:
    """Cluster a sample and find how many lists hold its queries' neighbours."""
    rng = np.random.default_rng(seed)
    n, d = x.shape
    rotation = np.linalg.qr(rng.normal(size=(d, d)))[0]
    lists = Lists(x[rng.choice(n, max(1, min(count, n // 8)), replace=False)], 1, rotation)
    for _ in range(8):
        own = lists.assign(x)
        size = np.bincount(own, minlength=len(lists.centres))
        total = np.zeros_like(lists.centres)
        np.add.at(total, own, x)
        lists.centres = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], lists.centres)
    own = lists.assign(x)
    q = x[rng.choice(n, min(n, TRIALS), replace=False)]
    near = np.argsort(-(q @ x.T), axis=1)[:, :k]
    place = np.argsort(lists.order(q), axis=1)                       # place[q, l]: when list l is probed
    lists.probes = int(np.quantile(np.take_along_axis(place, own[near], 1), RECALL, method="higher")) + 1
    return lists


def best(qi: np.ndarray, xi: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best pairs of every query, best first, and their ranks from 0."""
    order = np.lexsort((xi, -score, qi))
    qi, xi, score = qi[order], xi[order], score[order]
    rank = np.arange(len(qi)) - np.searchsorted(qi, qi)
    kept = rank < k
    return qi[kept], xi[kept], score[kept], rank[kept]


def reaching(q: np.ndarray, x: np.ndarray, bar: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of a query and a candidate whose inner product reaches the query's bar.

    It does so if their squared distance is at most ``q2 + x2 - 2 * bar``, to
    which the tests compare the distance over the columns read so far.
    """
    (m, d), n = q.shape, len(x)
    q2, x2 = (q ** 2).sum(1), (x ** 2).sum(1)
    inner, seen, cols = np.zeros((m, n)), 0, np.arange(n)
    while seen < d:
        part = slice(seen, seen + COLUMNS)
        inner += q[:, part] @ x[cols, part].T
        seen = min(seen + COLUMNS, d)
        slack = (1 + DOUBT / seen ** 0.5) ** 2 * seen / d if seen < d else 1
        least_q = ((q[:, :seen] ** 2).sum(1) - slack * (q2 - 2 * bar)) / 2
        least_x = ((x[cols, :seen] ** 2).sum(1) - slack * x2[cols]) / 2
        stay = inner >= least_q[:, None] + (least_x - 1e-9)
        left = np.count_nonzero(stay)
        if seen == d or left < FEW * stay.size:
            break
        wanted = stay.any(0)                                         # candidates that some query still follows
        if not wanted.all():
            inner, cols = inner[:, wanted], cols[wanted]
    a, b = np.nonzero(stay)
    score, b = inner[a, b], cols[b]
    while seen < d and len(a):
        part = slice(seen, seen + COLUMNS)
        score = score + np.einsum("ij,ij->i", q[a, part], x[b, part])
        seen = min(seen + COLUMNS, d)
        slack = (1 + DOUBT / seen ** 0.5) ** 2 * seen / d if seen < d else 1
        apart = (q[a, :seen] ** 2).sum(1) + (x[b, :seen] ** 2).sum(1) - 2 * score
        stay = apart <= slack * (q2[a] + x2[b] - 2 * bar[a]) + 2e-9
        a, b, score = a[stay], b[stay], score[stay]
    return a, b, score


def scan(q: np.ndarray, x: np.ndarray, bar: np.ndarray, k: int, rows: int = 1024, block: int = 2048) -> tuple[np.ndarray, np.ndarray]:
    """Query and candidate indexes of at most ``k`` largest inner products per
    query that reach its ``bar``.  Both sides are rotated."""
    out = []
    for top in range(0, len(q), rows):
        part, level = q[top:top + rows], bar[top:top + rows].copy()
        found = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
        for at in range(0, len(x), block):
            a, b, score = reaching(part, x[at:at + block], level)
            *found, rank = best(*map(np.append, found, (a, b + at, score)), k)
            full = rank == k - 1
            level[found[0][full]] = np.maximum(level[found[0][full]], found[2][full])
        out.append((found[0] + top, found[1]))
    return tuple(map(np.concatenate, zip(*out))) if out else (np.zeros(0, int), np.zeros(0, int))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row.

    Returns ``query_id``, ``rank`` from 1, the neighbour's key under its own
    name and ``score``, computed in double precision on the original vectors.
    Ties go to the smaller key; a query is no neighbour of its own.  Vectors
    that are null, zero, of another length than most, or hold null or
    non-finite components take no part.  Every other row is searched; lists are
    learned from a sample of ``SAMPLE`` vectors.  A query gets fewer than ``k``
    rows only if there are no more.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"),
                          F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where(F.expr("id IS NOT NULL AND exists(v, x -> x != 0) AND "
                             "forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"))
    kind = rows.schema["id"].dataType.simpleString()
    size = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).limit(1).collect()
    empty = f"query_id {kind}, rank int, `{key}` {kind}, score double"
    if not size:
        return vectors.sparkSession.createDataFrame([], empty)
    rows = rows.where(F.size("v") == size[0].n)

    # Of equal vectors only the k + 1 smallest keys can be among anyone's nearest.
    first = Window.partitionBy("v").orderBy("id")
    distinct = stored(rows.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
                      .groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids"))
                      .withColumn("own", F.col("ids")[0]), "distinct-vectors")
    asking = stored(rows.where("asks").join(distinct, "v").select(F.col("id").alias("query_id"), "own"), "queries")
    sample = distinct.orderBy(F.xxhash64("own"), "own").limit(SAMPLE).select("own", "v").toArrow()
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], empty)
    learned = _matrix(sample["v"])
    lists = learn_lists(learned, -(-distinct.count() // LIST), k)
    first, first_keys = learned[:FIRST], sample["own"].combine_chunks()[:FIRST]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best of the first vectors for each query, and the bar that they set."""
        for b in batches:
            if b.num_rows:
                q = _matrix(b.column(1))
                scores = q @ first.T
                held = min(k + 1, len(first))
                near = np.argpartition(-scores, held - 1, axis=1)[:, :held]
                exact = np.einsum("ij,ikj->ik", q, first[near])
                bar = pa.array(exact.min(1) if held > k else np.full(len(q), -np.inf))
                offsets = pa.array(np.arange(len(q) + 1) * held, pa.int32())
                keys = pa.ListArray.from_arrays(offsets, first_keys.take(pa.array(near.ravel())))
                yield pa.RecordBatch.from_arrays([*b.columns, bar, keys, pa.ListArray.from_arrays(offsets, pa.array(exact.ravel()))],
                                                 names=["own", "v", "bar", "near", "scores"])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                own = pa.array(lists.assign(_matrix(b.column(1))).astype(np.int32))
                yield pa.RecordBatch.from_arrays([own, *b.columns], names=["list", "own", "v"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                near = lists.order(_matrix(b.column(1)))[:, :lists.probes]
                row = pa.array(np.repeat(np.arange(len(near)), near.shape[1]))
                yield pa.RecordBatch.from_arrays([pa.array(near.ravel().astype(np.int32)), *(c.take(row) for c in b.columns)],
                                                 names=["list", "own", "v", "bar"])

    schema = f"list int, own {kind}, v array<double>"
    rest = distinct.select("own", "v").join(
        F.broadcast(distinct.orderBy(F.xxhash64("own"), "own").limit(FIRST).select("own")), "own", "left_anti")
    base = stored(rest.mapInArrow(assign, schema), "vector-lists")
    queries = stored(distinct.join(asking.select("own").distinct(), "own", "left_semi").select("own", "v")
                     .mapInArrow(compare, f"own {kind}, v array<double>, bar double, near array<{kind}>, scores array<double>"),
                     "compared-queries")
    probes = queries.select("own", "v", "bar").mapInArrow(probe, f"{schema}, bar double")
    # Two numbers per list: how many tasks share its vectors and, if very many ask, its queries.
    sizes = (base.groupBy("list").agg(F.ceil(F.count("*") / SHARE).cast("int").alias("shares")).join(
        probes.groupBy("list").agg(F.ceil(F.count("*") / QUERIES).cast("int").alias("blocks")), "list"))
    parts = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    pick = lambda n: F.pmod(F.xxhash64("own"), F.col(n)).cast("int")
    probes = probes.join(F.broadcast(sizes), "list").withColumn("block", pick("blocks")).withColumn("share", parts("shares"))
    base = base.join(F.broadcast(sizes), "list").withColumn("share", pick("shares")).withColumn("block", parts("blocks"))

    def search(q: pa.Table, x: pa.Table) -> pa.Table:
        qi, xi, score = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
        if len(q) and len(x):
            a, b = _matrix(q["v"]), _matrix(x["v"])
            qi, xi = scan(a @ lists.rotation, b @ lists.rotation, q["bar"].to_numpy(), k + 1)
            score = np.einsum("ij,ij->i", a[qi], b[xi])
        return pa.table({"asked": q["own"].take(pa.array(qi)), "own": x["own"].take(pa.array(xi)), "score": score})

    by = ("list", "share", "block")
    found = probes.drop("shares", "blocks").groupBy(*by).cogroup(base.drop("shares", "blocks").groupBy(*by)).applyInArrow(
        search, f"asked {kind}, own {kind}, score double")
    found = found.unionByName(queries.select(F.col("own").alias("asked"), F.inline(F.arrays_zip("near", "scores")))
                              .toDF("asked", "own", "score"))
    top = Window.partitionBy("asked").orderBy(F.desc("score"), "own")
    found = found.withColumn("place", F.row_number().over(top)).where(F.col("place") <= k + 1)
    near = found.join(distinct.select("own", "ids"), "own").select("asked", "score", F.explode("ids").alias("id"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (asking.join(near, F.col("own") == F.col("asked")).where("id != query_id")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
