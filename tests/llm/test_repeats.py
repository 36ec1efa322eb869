import random
import string

import numpy as np
import pytest

from viewpulse.llm import repeats


def brute_force(docs, n=50):
    out, seen = {}, set()
    for i, text in sorted(docs.items()):
        data = (text or "").encode()
        strings = [data[k:k + n] for k in range(len(data) - n + 1)]
        gone = np.zeros(len(data) + 1, int)
        for k, s in enumerate(strings):
            if s in seen:
                gone[k:k + n] = 1
        seen.update(strings)
        out[i] = (len(data), int(gone.sum()), int((np.diff(gone, prepend=0) == 1).sum()),
                  bytes(b for b, g in zip(data, gone) if not g))
    return out


def test_groups_share_exactly_the_minimum_length():
    rng = np.random.default_rng(1)
    for _ in range(20):
        symbols = np.append(rng.integers(1, 3, 300), 0)
        order, group = repeats.common_prefix_groups(symbols, 6)
        suffixes = [tuple(symbols[i:]) for i in order]
        assert suffixes == sorted(suffixes)
        for j in range(1, len(order)):
            assert (group[j] == group[j - 1]) == (suffixes[j][:6] == suffixes[j - 1][:6])


@pytest.mark.parametrize("task", [4 << 20, 2_000])
def test_cuts_equal_a_search_of_all_strings(spark, monkeypatch, task):
    monkeypatch.setattr(repeats, "TASK_BYTES", task)
    rng = random.Random(3)
    say = lambda n, letters="abcdé ": "".join(rng.choices(letters, k=n))
    shared = [say(rng.choice([30, 49, 50, 51, 80, 400])) for _ in range(12)]
    docs = {}
    for i in range(160):
        parts = [say(rng.randrange(0, 90))]
        for _ in range(rng.randrange(4)):
            parts += [rng.choice(shared), say(rng.choice([0, 1, 5, 70]))]
        docs[i * 3] = "".join(parts)
    docs |= {600: docs[9], 601: docs[9], 602: "", 603: None, 604: "a" * 3000, 605: "a" * 2000 + "b" * 60, 606: "ab" * 900,
             607: docs[30][:60], 1: "a" * 49, 2: "a" * 50}
    rows = [(i, t, "x", "y") for i, t in docs.items()]
    rng.shuffle(rows)
    df = spark.createDataFrame([*rows, (None, "lost", "", "")], "doc_id long, text string, id string, hash string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(df).collect()}
    assert got == brute_force(docs)


def test_texts_that_share_only_phrases_are_not_filed_together():
    rng = random.Random(5)
    say = lambda n: "".join(rng.choices(string.ascii_letters, k=n))
    phrases = [say(20) for _ in range(10)]
    texts = ["".join(p + say(40) for p in phrases).encode() for _ in range(30)]     # made-up prose with common phrases
    data = np.frombuffer(b"".join(texts), np.uint8)
    hashes, text, _, _ = repeats.filed(data, np.cumsum([0, *map(len, texts)]))
    assert len(set(hashes.tolist())) == len({*zip(hashes.tolist(), text.tolist())})


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
