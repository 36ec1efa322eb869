"""From raw documents to training tokens, stage by stage.

Each stage takes the session, the documents that its predecessor kept and the
folder of the other tables.  All but the last return documents with the
columns they came with.  No stage relies on document ids: they may be missing
or repeated, and each row is judged and kept for itself.  Null and empty texts
are neither toxic nor leaks; they are copies of each other, so one stays.
Columns may have any names, and tables may be empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm import bpe, decontamination, ngram_join, secrets, toxicity
from viewpulse.llm.batches import stored
from viewpulse.llm.jobs import TOXIC_FROM, VOCABULARY
from viewpulse.llm.samples import held_out
from viewpulse.sources.tables import read_table


ROW = "__row"
BENCHMARK_WINDOW = 10       # words in a row that make a leak


def _with_rows(docs: DataFrame) -> DataFrame:
    """Each document's text beside ``doc_id``, which holds the whole row in a
    struct, so that operators hand the row through."""
    return docs.select(F.struct(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns))).alias("doc_id"), "text")


def _columns(docs: DataFrame) -> dict[str, Column]:
    """The columns of ``docs`` in rows that ``_with_rows`` packed."""
    return {c: F.col(f"doc_id.c{i}").alias(c) for i, c in enumerate(docs.columns)}


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number in ``ROW``, written so that it stays the same."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "corpus-rows")


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents with toxic words, learned from the labelled ones that are not held out."""
    known = ~held_out(F.col("doc_id"))
    scores = toxicity.toxic_scores(_with_rows(docs), docs.where(known), read_table(spark, base, "labels").where(known))
    return scores.where(F.col("score") < TOXIC_FROM).select(*_columns(docs).values())


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the first document of each group of near copies.  Repeated rows are copies too."""
    rows = _numbered(docs)
    copies = ngram_join.similar_documents(rows, key=ROW).where(f"{ROW} != class_id").select(ROW)
    return rows.join(copies, ROW, "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item.

    Shorter items are no evidence: their few words occur in ordinary texts.
    """
    rows, benchmark = _numbered(docs), read_table(spark, base, "benchmark")
    long = F.size(F.array_remove(decontamination.split_words(F.col("text")), "")) >= BENCHMARK_WINDOW
    found = decontamination.find_passages(rows, benchmark.where(long), BENCHMARK_WINDOW, key=ROW)
    return (rows.join(found.where(F.size("hits") > 0).select(ROW), ROW, "left_anti")
            .select(*(F.col(f"`{c}`") for c in docs.columns)))


def mask_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace secrets in the texts and count the characters of changed ones anew."""
    found = secrets.search_secrets(_with_rows(docs), secrets.fit_secrets(docs))
    columns = _columns(docs)
    columns["text"] = F.coalesce("masked", columns["text"]).alias("text")
    if "n_chars" in columns:
        counted = F.length("masked").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("masked").isNull(), columns["n_chars"]).otherwise(counted).alias("n_chars")
    return found.select(*columns.values())


def tokenize(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of every remaining text."""
    return bpe.encode_and_decode(docs, bpe.read_vocabulary(VOCABULARY)).select("doc_id", "n_tokens", "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents; each starts from its predecessor's files."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, base)
