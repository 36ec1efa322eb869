import random

import numpy as np
import corpus_pipeline
import pytest

from viewpulse.llm import bpe


@pytest.fixture()
def corpus(spark, scratch):
    """Made-up documents: plain ones, and some for each stage to act on."""
    rng, words = random.Random(6), [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    say = lambda n: " ".join(rng.choices(words, k=n))
    docs = {i: say(60) for i in range(200)}
    labels = [(i, 1, 0) for i in docs]
    for i in range(200, 320):
        docs[i] = f"{say(20)} grumblewit {say(20)} snorkwort {say(20)}"
        labels.append((i, 1, 1))
    leak = say(12)
    docs |= {400: docs[5], 401: docs[7] + " more", 402: f"{say(30)} {leak} {say(30)}", 403: say(30) + " password = hunter2hunter2",
             404: None, 405: ""}
    rows = [(i, t, "en", "x", len(t or "")) for i, t in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch, docs


def test_every_stage_acts_on_its_documents_only(spark, corpus):
    base, docs = corpus
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, base).collect()}
    assert out.keys() == {*range(200), 403, 404}
    merges = bpe.MergeList(bpe.read_vocabulary("byte_bpe_50k.json"))
    text = lambda i: bpe.decode_ids(merges.bytes, np.frombuffer(out[i].token_ids, "<u4"))
    assert all(text(i) == docs[i] for i in range(200))
    assert text(403).endswith(" [SECRET]") and text(404) == ""


def test_rows_without_or_with_repeated_ids_are_treated_alike(spark, corpus):
    """Made-up rows: a secret or a leak in each, and ids that tell nothing."""
    base, docs = corpus
    secret = docs[403]
    tail = " ".join(secret.split()[:30])
    rows = [(None, secret, "a"), (1, secret + " one", "b"), (1, "two " + secret, "c"), (1, "plain", "d"), (None, None, "e"), (2, "", "f")]
    odd = spark.createDataFrame(rows, "doc_id long, text string, masked string")
    got = sorted((r.masked, r.doc_id, r.text) for r in corpus_pipeline.mask_secrets(spark, odd, base).collect())
    clean = f"{tail} [SECRET]"
    assert got == [("a", None, clean), ("b", 1, clean + " one"), ("c", 1, "two " + clean), ("d", 1, "plain"), ("e", None, None), ("f", 2, "")]

    toxic = docs[200]
    odd = spark.createDataFrame([(None, toxic, "a"), (1, toxic, "b"), (1, docs[3], "c"), (None, docs[4], "d"), (9, None, "e")],
                                "doc_id long, text string, score string")
    labelled = spark.read.parquet(f"{base}/documents.parquet").selectExpr("doc_id", "text", "'' AS score")
    kept = corpus_pipeline.drop_toxic(spark, labelled.union(odd), base).where("score != ''").collect()
    assert sorted(r.score for r in kept) == ["c", "d", "e"]

    odd = spark.createDataFrame([(None, docs[3], "a"), (1, docs[4], "b"), (1, docs[3], "c"), (1, docs[4], "b"), (2, "", "d"), (3, None, "e")],
                                "doc_id long, text string, `class id` string").coalesce(1)
    kept = corpus_pipeline.drop_near_copies(spark, odd, base).collect()
    assert sorted(r["class id"] for r in kept) == ["a", "b", "d"]

    odd = spark.createDataFrame([(None, docs[402], "a"), (1, docs[402], "b"), (1, docs[3], "c"), (None, None, "d")],
                                "doc_id long, text string, hits string")
    assert {r.hits for r in corpus_pipeline.drop_benchmark_leaks(spark, odd, base).collect()} == {"c", "d"}


def test_a_short_benchmark_item_drops_nothing(spark, corpus, scratch):
    base, docs = corpus
    spark.createDataFrame([(1, "wordaa"), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/short/benchmark.parquet")
    all_docs = spark.read.parquet(f"{base}/documents.parquet")
    assert corpus_pipeline.drop_benchmark_leaks(spark, all_docs, f"{scratch}/short").count() == len(docs)


def test_every_stage_takes_an_empty_table(spark, corpus):
    base, _ = corpus
    none = spark.read.parquet(f"{base}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, none, base)
        assert out.count() == 0 and (name == "tokens" or out.schema.names == none.schema.names)
