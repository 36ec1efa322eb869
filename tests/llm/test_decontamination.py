import random
import re

import pytest

from viewpulse.llm import decontamination

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(text, items, n=10):
    doc, hit, found = words(text), set(), set()
    for item, passage in items:
        terms = words(passage)
        size = min(n, len(terms))
        for s in range(len(terms) - size + 1 if size else 0):
            for p in range(len(doc) - size + 1):
                if doc[p:p + size] == terms[s:s + size]:
                    hit.update(range(p, p + size))
                    found.add(str(item))
    return len(doc), sorted(hit), sorted(found)


@pytest.mark.parametrize("block", [1_000_000, 100])
def test_matches_equal_a_search_word_by_word(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK", block)
    rng = random.Random(7)
    common = ["the", "of", "a", "and"]
    rare = [f"w{i}é" for i in range(60)]
    say = lambda n: [rng.choice(common if rng.random() < 0.6 else rare) for _ in range(n)]
    items = [(i, " ".join(say(rng.choice([1, 3, 9, 10, 11, 25, 40])))) for i in range(2, 30)]
    items += [(30, items[3][1]), (30, items[3][1]), (31, None), (None, "the of"), (32, ""), (33, "--"), (34, "É É été")]
    docs = []
    for i in range(150):
        text = say(rng.randrange(0, 60))
        if i % 2:
            passage = rng.choice(items[:28])[1].split()
            cut = rng.randrange(len(passage))
            text[5:5] = passage if i % 3 else passage[cut:] + passage[:cut]
        docs.append((i, rng.choice(["", " ", "-- "]) + rng.choice([" ", ", ", "\n"]).join(text).upper() * (i % 5 == 0)
                     + " ".join(text) + rng.choice(["", "."]), "x", 1))
    docs += [(1000, None, None, None), (1001, "", "", 0), (1002, "é É été É É ÉTÉ", "", 0),
             (1003, "the a " * 30_000 + items[5][1], "", 0), (None, items[4][1], "", 0)]
    df = spark.createDataFrame(docs, "doc_id long, text string, item string, n_words int")
    bench = spark.createDataFrame([(*r, "x") for r in items], "item_id long, text string, term string")
    got = {r.doc_id: (r.n_words, r.hits, r["items"]) for r in decontamination.find_passages(df, bench).collect()}
    real = [(i, t) for i, t in items if i is not None]
    assert got == {d[0]: brute_force(d[1], real) for d in docs}
    none = decontamination.find_passages(df, bench.limit(0)).collect()
    assert len(none) == len(docs) and not any(r.hits or r["items"] for r in none)
    assert decontamination.find_passages(df.limit(0), bench).count() == 0


def test_near_matches_need_the_rarest_words_at_their_distance(spark):
    passage = "one two three four five six seven eight nine ten"
    df = spark.createDataFrame([(1, passage.replace("five", "5 5")), (2, passage.replace("three four five six", "3")),
                                (3, "two " * 9 + "one nine " * 9), (4, "three four five six seven eight ten " * 5)],
                               "doc_id long, text string")
    got = {r.doc_id: (r.hits, r.near_items) for r in decontamination.find_passages(
        df, spark.createDataFrame([(7, "five six " + passage[14:] + " two")], "item_id long, text string")).collect()}
    assert got[2] == ([], []) and got[3] == ([], [])


def test_a_short_item_is_near_when_its_rarest_word_was_changed(spark):
    df = spark.createDataFrame([(1, "we saw the purple heron today"), (2, "the heron and the purple"), (3, "nothing")],
                               "doc_id long, text string")
    items = spark.createDataFrame([(7, "the purple flamingo heron")], "item_id long, text string")
    got = {r.doc_id: (r.hits, r.near_items) for r in decontamination.find_passages(df, items, slack=1).collect()}
    assert got == {1: ([], ["7"]), 2: ([], []), 3: ([], [])}
