import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from viewpulse.llm import bpe, chunked_bpe, jobs, periodic_runs, whitening


def slow_runs(w):
    """All runs of a word list, by trying every period at every place."""
    found = []
    for q in range(1, len(w) // 4 + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            run = w[i:j + q]
            smaller = any(run[p:] == run[:-p] for p in range(1, q))
            if j - i + q >= max(6, 4 * q) and not smaller:
                found.append((i, j - i + q, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force(spark):
    """Made-up texts of few different words, many of them repeated."""
    rng = random.Random(1)
    texts = [" \n".join(w for _ in range(rng.randrange(6))
                        for w in [str(rng.randrange(rng.choice([1, 2, 3, 30]))) for _ in range(rng.randrange(1, 9))]
                        * rng.choice([1, 1, 3, 4, 5, 9])) for _ in range(400)]
    texts += ["", "  \t\v", "x " * 50_000 + "y", "é é " * 9, "a b c " * 30 + "a b d " * 30]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, None, None), (5, texts[5], "x"), (None, "a a a a a a", "")]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = periodic_runs.periodic_runs(df).collect()
    assert len(got) == len(rows)
    by_key = {}
    for r in got:
        by_key.setdefault(r.doc_id, []).append(r)
    assert len(by_key[5]) == 2 and by_key[5][0] == by_key[5][1]
    assert sorted((r.n_words, r.collapsed) for r in by_key[None]) == [(0, ""), (6, "a")]
    for i, text in enumerate(texts):
        words = text.encode().split()
        want = slow_runs(words) if len(words) < 5_000 else [(0, 50_000, 1)]
        r = by_key[i][0]
        assert [tuple(run) for run in r.runs] == want
        repeated = {j for s, n, q in want for j in range(s + q, s + n)}
        assert r.collapsed == b" ".join(w for j, w in enumerate(words) if j not in repeated).decode()
    assert periodic_runs.periodic_runs(df.limit(0)).count() == 0


def test_run_digests_name_the_run_with_most_periods(spark):
    df = spark.createDataFrame([(1, "a b " * 4 + "x " * 7 + "c d e " * 4), (2, "x " * 8 + "y z " * 8), (3, "no runs")],
                               "doc_id long, text string")
    out = {r.doc_id: r[1:6] for r in jobs.run_digests(df).collect()}
    assert out == {1: (3, 8, 7, 1, 7000), 2: (2, 0, 8, 1, 8000), 3: (0, None, None, None, None)}


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_vocabulary("byte_bpe_50k.tiktoken", os.environ["TOKENIZER_DIR"])


def test_chunked_encoding_equals_the_library(spark, ranks):
    """Made-up texts; with short chunks, nearly all are stitched from several."""
    rng = random.Random(2)
    bits = ["don't", " we'll", "  ", "\n", " ", "word", " another", "12", "é", "中文", "🙂", "!?", "'", "'s", "\t", "x" * 30, "   \n  ", " "]
    texts = ["".join(rng.choices(bits, k=rng.randrange(120))) for _ in range(300)]
    texts += ["y" * 500, " " * 400 + "z", "'" * 200 + "s top", "a\n" * 300, "ab " * 300, "\n" * 99 + " b"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(7, texts[7], "y"), (None, None, None), (None, "ab " * 300, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string, piece string")
    library = tiktoken.Encoding("t", pat_str=chunked_bpe.PATTERN, mergeable_ranks=chunked_bpe.Encoder(ranks).ranks, special_tokens={})
    got = sorted(((r.doc_id, r.token_ids, bytes(r.decoded)) for r in chunked_bpe.encode_and_decode(df, ranks, chunk=40, overlap=12).collect()), key=str)
    want = sorted(((k, library.encode_ordinary(t or ""), (t or "").encode()) for k, t, _ in rows), key=str)
    assert got == want
    assert chunked_bpe.encode_and_decode(df.limit(0), ranks).count() == 0


def test_long_runs_of_space_are_encoded(spark, ranks):
    rows = [(1, "a" + " " * 1_500_000 + "b"), (2, "c" * 100_000)]
    out = {r.doc_id: r for r in chunked_bpe.encode_and_decode(spark.createDataFrame(rows, "doc_id long, text string"), ranks).collect()}
    assert len(out[1].token_ids) == 1_500_001 and bytes(out[1].decoded).decode() == rows[0][1]
    assert bytes(out[2].decoded).decode() == rows[1][1]


@pytest.mark.parametrize("matrix", [
    np.eye(5), np.diag([2.0, 1, 1, 0, 0]), np.ones((6, 6)), np.diag([1, 1 + 1e-13, 1 - 1e-13, 5]), np.array([[3.0]]),
    np.cov(np.random.default_rng(0).normal(size=(40, 300)) * np.logspace(0, 4, 40)[:, None])])
def test_components_are_eigenvectors(matrix):
    values, axes = whitening.components(matrix)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], rtol=0, atol=1e-13 * values[0])
    assert np.abs(axes.T @ axes - np.eye(len(matrix))).max() < 1e-13
    assert np.abs(matrix @ axes - axes * values).max() < 1e-13 * values[0]


def test_whitened_rows_against_plain_numpy(spark):
    rng = np.random.default_rng(4)
    good = rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5))
    bad = [None, [1.0, None, 2.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] * 5, [1e300] * 5, [1.0, 2.0], []]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(good)] + [(1000 + i, v, None) for i, v in enumerate(bad)]
    rows += [(None, good[0].tolist(), ""), (3, good[3].tolist(), "")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, x string").repartition(3)
    vectors = whitening.fixed_point(df, 64, 1_000_000)
    learned = whitening.fit(vectors, count=4)
    out = whitening.apply(vectors, learned).collect()

    x = np.floor(64 * np.vstack([good, good[[0, 3]]])) + 1_000_000
    apart = x - x.mean(0)
    values, axes = np.linalg.eigh(apart.T @ apart / len(x))
    assert len(out) == learned.n == len(x) and learned.identity_error < 1e-9
    assert np.allclose(learned.explained, values[::-1][:4] / values.sum())
    want = apart @ (axes / np.sqrt(values))[:, ::-1][:, :4]
    exact = [sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(r, x.sum(0))) for r in x]
    by_key = {r.key: r for r in out}
    signs = np.sign(by_key[0].whitened) * np.sign(want[0])
    for i in range(300):
        assert np.allclose(by_key[i].whitened, want[i] * signs, atol=1e-9)
        assert by_key[i].deviation == exact[i]


def test_whitening_of_few_or_equal_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    same = whitening.fixed_point(df, 64, 0)
    assert whitening.apply(same, whitening.fit(same)).select(F.size("whitened"), "deviation").distinct().collect() == [(0, 0)]
    assert whitening.fit(same.limit(0)) is None
    large = whitening.fixed_point(df.withColumn("embedding", F.expr("array(vec_id * 1e15, -1e15)")), 64, 0)
    assert [r.deviation for r in whitening.apply(large, whitening.fit(large)).collect()] == [None, None]
