import random

import pytest

from viewpulse.llm import components as component_search
from viewpulse.llm import ngram_join
from viewpulse.llm.components import components


def runs(text, n=5):
    words = (text or "").split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_components(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 130)] + [(200, 200)]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    root = {n: n for e in edges for n in e}
    for _ in edges:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    rng.shuffle(edges)
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {n: r for n, r in root.items() if n != r}


@pytest.mark.parametrize("edges, most", [
    ([(0, i) for i in range(1, 40)] * 2, 1),                              # hangs from node 0 already
    ([(i, k) for i in range(2, 40) for k in (0, 1)], 2),                  # all nodes hang from the same two
    ([(i, i + 1) for i in range(64)], 7),
])
def test_components_are_written_few_times(spark, monkeypatch, edges, most):
    written, stored = [], component_search.stored
    monkeypatch.setattr(component_search, "stored", lambda df, job: written.append(job) or stored(df, job))
    got = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted((r.node, r.root) for r in got) == [(n, 0) for n in range(1, 1 + max(map(max, edges)))]
    assert len(written) <= most


@pytest.mark.parametrize("block", [512, 7])
def test_links_equal_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    rng, words = random.Random(2), [f"wörd{i}" for i in range(500)]
    docs = []
    for _ in range(40):
        base = rng.choices(words, k=rng.choice([3, 8, 40, 120]))
        for _ in range(rng.choice([1, 1, 2, 6])):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            docs.append(" ".join(copy))
    docs += [docs[0]] * 30 + ["", None, "  ", "one", "one", " leading and trailing words here ", "x" * 100_000, "y " * 30_000]
    rows = [(i, t, "x") for i, t in enumerate(docs)]
    got = {r.doc_id: r for r in ngram_join.similar_documents(
        spark.createDataFrame(rows + [(None, "lost", "")], "doc_id long, text string, id string")).collect()}
    texts = {}
    for i, t in enumerate(docs):
        texts.setdefault(t or "", i)
    links = {t: {u for u in texts if u != t and (a := runs(t)) and (b := runs(u)) and len(a & b) / len(a | b) >= 0.8} for t in texts}
    assert {i: (r.copy_of, r.n_links) for i, r in got.items()} == {
        i: (texts[t or ""], len(links[t or ""])) for i, t in enumerate(docs)}
    for t in texts:
        group, new = {t}, {t}
        while new:
            new = {u for v in new for u in links[v]} - group
            group |= new
        assert got[texts[t]].class_id == min(texts[u] for u in group)


def test_texts_that_share_only_boilerplate_part(spark):
    """Sixty texts of 60 common words and 40 of their own; the first two also have a near copy each."""
    common, rows = [f"c{i}" for i in range(60)], []
    for i in range(60):
        own = [f"w{i}_{k}" for k in range(40)]
        rows.append((i, common + own))
        if i < 2:
            rows.append((100 + i, common + own[:-3] + ["x", "y", "z"]))
    grams = [(0, i, hash(g), len(runs(" ".join(words)))) for i, words in rows for g in runs(" ".join(words))]
    got = ngram_join.split_by_rare_grams(spark.createDataFrame(grams, "root long, id long, gram long, size long"), 0.8)
    assert {(r.node, r.root) for r in got.collect()} == {(100, 0), (101, 1)}


def test_empty_table(spark):
    assert ngram_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
