import random

import numpy as np
import pyarrow as pa
import pytest

from viewpulse.llm import crf, quality, toxicity

DOCS = "doc_id long, text string, score string, label int"


def brute_force(emissions, steps, y=None):
    """Marginals of a short chain by adding up all label sequences."""
    n, total, ones = len(emissions), 0.0, np.zeros(len(emissions))
    for code in range(2 ** n):
        y = np.array([code >> i & 1 for i in range(n)])
        w = np.exp(emissions @ y + sum(steps[a, b] for a, b in zip(y, y[1:])))
        total, ones = total + w, ones + w * y
    return ones / total


def test_marginals_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 1, 7, 5])
    emissions, steps = rng.normal(size=lengths.sum()), rng.normal(size=(2, 2))
    got = crf.probability(sum(crf.messages(emissions, lengths, steps)))
    want = [brute_force(e, steps) for e in np.split(emissions, np.cumsum(lengths)[:-1])]
    assert np.allclose(got, np.concatenate(want))


def test_skipping_plain_words_changes_no_marginal():
    chain = crf.Chain(np.array([-1.2, 3.0, 1.0]), np.array([[0.7, -0.9], [-0.4, 0.3]]))
    model = toxicity.ToxicWords({"grubby ": 4.0, "grub": 2.5}, chain)
    words = "a b grubby c d e grubs f grubby g h".split()
    lengths, places, p = model.marginals([" ".join(words), "nothing here", ""])
    assert lengths.tolist() == [3, 0, 0]
    assert places.tolist() == [2, 6, 8]
    assert np.allclose(p, brute_force(model.emissions(model.odds(words)), chain.steps)[places])


def prose(rng, n):
    return " ".join("".join(rng.choices("aeionrst", k=rng.randrange(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def quality_rows():
    """Made-up documents: plain lines are good, lines of marks and repeats are bad."""
    rng, rows = random.Random(3), []
    for i in range(120):
        lines = [prose(rng, 12) for _ in range(rng.randrange(1, 5))]
        if i % 3 == 0:
            lines = [x.replace(" ", "%% ") for x in lines]
        rows.append((i, "\n".join(lines), "x", int(i % 3 != 0)))
    return rows


def test_quality_on_documents_not_learned_from(spark, quality_rows):
    train, rest = quality_rows[:80], quality_rows[80:]
    odd = [(1000, None, None, None), (1001, "", "", None), (None, "\n\n", "", None), (1002, "\n" + prose(random.Random(1), 9), "", 1),
           rest[0], (1003, "é\n" * 20_000, "", None)]
    t, d = spark.createDataFrame(train, DOCS), spark.createDataFrame(rest + odd, DOCS)
    out = quality.quality_scores(d, t, t, "label").collect()
    assert len(out) == len(rest) + len(odd)
    scores = {r.doc_id: r.score for r in out}
    assert all((scores[i] >= 0.5) == bool(y) for i, _, _, y in rest)
    assert scores[1000] == scores[1001] == pytest.approx(2 / 3, abs=0.02)
    assert all(0 <= s <= 1 for s in scores.values())
    assert {r.doc_id: r.n_lines for r in out}[1003] == 20_000
    assert quality.quality_scores(d.limit(0), t, t, "label").count() == 0
    assert {r.score for r in quality.quality_scores(d, t.limit(0), t, "label").collect()} == {0.5}


def test_toxic_words_and_their_unseen_forms(spark):
    """Made-up insults, so that the test holds no real ones."""
    rng, rows = random.Random(4), []
    for i in range(300):
        words = prose(rng, 60).split()
        if i % 3 == 0:
            for _ in range(3):
                words.insert(rng.randrange(60), rng.choice(["grumblewit", "Grumbleface", "grumbling", "snorkwort"]))
        rows.append((i, " ".join(words), "x", int(i % 3 == 0)))
    train, rest = rows[:200], rows[200:]
    text = "élan you grumblehead, go"
    odd = [(1000, None, None, None), (1001, "", "", None), (1002, text, "", 1), rest[0]]
    t, d = spark.createDataFrame(train, DOCS), spark.createDataFrame(rest + odd, DOCS)
    out = toxicity.toxic_scores(d, t, t, "label").collect()
    assert len(out) == len(rest) + len(odd)
    scores = {r.doc_id: r.score for r in out}
    assert all((scores[i] >= 0.7) == bool(y) for i, _, _, y in rest)
    assert scores[1000] == scores[1001] == 0
    (span,) = {r.doc_id: r.spans for r in out}[1002]
    assert text[span.start:span.end] == "grumblehead"
    assert toxicity.toxic_scores(d.limit(0), t, t, "label").count() == 0
    assert {r.score for r in toxicity.toxic_scores(d, t.limit(0), t, "label").collect()} == {0.0}


def test_few_toxic_documents_among_many_words_are_learned_from(monkeypatch):
    """Made-up insults; the plain documents alone exceed the words trained from."""
    monkeypatch.setattr(toxicity, "FIELD_WORDS", 500)
    rng = random.Random(5)
    bad = lambda: f"{prose(rng, 10)} grumblewit {prose(rng, 10)} snorkwort {prose(rng, 5)}"
    texts = [prose(rng, 25) for _ in range(600)] + [bad() for _ in range(6)]
    model = toxicity.fit_words(pa.array(texts), pa.array([0] * 600 + [1] * 6))
    lengths, _, p = model.marginals([bad(), bad()])
    assert all(part.max() >= 0.7 for part in np.split(p, np.cumsum(lengths)[:-1]))


def test_long_documents_are_learned_from(spark):
    """Made-up documents of over 25,000 characters, none shorter."""
    rng, rows = random.Random(8), []
    for i in range(60):
        bad = i % 2
        lines = [prose(rng, 20) + (" grumblewit" if bad and rng.random() < 0.2 else "") for _ in range(260)]
        rows.append((i, "\n".join(x.replace(" ", "%% ") if bad else x for x in lines), "x", bad))
    assert min(len(r[1]) for r in rows) > 25_000
    docs = spark.createDataFrame(rows, DOCS)
    labels = docs.selectExpr("doc_id", "1 - label AS quality", "label AS toxic")
    learn = docs.where("doc_id < 40"), labels.where("doc_id < 40")
    bad = {r[0] for r in rows if r[3] and r[0] >= 40}
    rest = docs.where("doc_id >= 40")
    good = quality.quality_scores(rest, *learn).where("score >= 0.5").collect()
    assert {r.doc_id for r in good} == set(range(40, 60)) - bad
    toxic = toxicity.toxic_scores(rest, *learn).where("score >= 0.7").collect()
    assert {r.doc_id for r in toxic} == bad


def test_offsets_of_toxic_words_after_letters_that_grow(spark):
    rng = random.Random(9)
    rows = [(i, prose(rng, 20) + (" grumblewit " if i % 2 else " ") + prose(rng, 20), "x", i % 2) for i in range(80)]
    docs = spark.createDataFrame(rows, DOCS)
    text = "\u0130\u0130\u0130 \u03a3\u00df grumblewit go"
    odd = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = toxicity.toxic_scores(odd, docs, docs.selectExpr("doc_id", "label AS toxic")).first().spans
    assert [text[s.start:s.end] for s in spans] == ["grumblewit"]
