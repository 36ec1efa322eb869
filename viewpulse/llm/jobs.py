"""Corpus jobs: each applies one operator to a whole table and returns one row
per document, page, vector or conversation.

Every function takes the session and the folder of the tables.  Texts are
represented by digests, so that results stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm import (bpe, chat, chunked_bpe, decontamination, neighbours, ngram_join, periodic_runs, quality, repeats,
                           secrets, toxicity, urls, whitening)
from viewpulse.llm.batches import stored
from viewpulse.llm.samples import held_out
from viewpulse.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"
TOXIC_FROM = 0.7


def _training(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Documents, those to learn from, and their labels."""
    docs = read_table(spark, base, "documents")
    known = ~held_out(F.col("doc_id"))
    return docs, docs.where(known), read_table(spark, base, "labels").where(known)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, learned from those that are not held out."""
    scores = quality.quality_scores(*_training(spark, base))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "n_lines", "n_bad_lines")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document with the offending words' places."""
    scores = toxicity.toxic_scores(*_training(spark, base))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "spans")


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    coded = bpe.encode_and_decode(read_table(spark, base, "documents"), bpe.read_vocabulary(VOCABULARY))
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: counts per pattern, and all spans as text."""
    found = secrets.find_secrets(read_table(spark, base, "documents"))
    written = "transform({}, s -> concat_ws(':', s.kind, s.start, s.end))"
    return found.select(
        "doc_id", *(F.expr(f"CAST(size(filter(spans, s -> s.kind = '{k}')) AS BIGINT)").alias(f"n_{k}")
                    for k in ("assign", "access", "hex")),
        F.expr(f"sha2(array_join({written.format("filter(spans, s -> s.kind != 'random')")}, ','), 256)").alias("base_sha256"),
        F.expr(f"array_join({written.format('spans')}, ',')").alias("spans"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest(read_table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what reading them back gives."""
    formatted = stored(chat.format_conversations(turns), "conversations")
    read = chat.read_conversations(formatted)
    said = F.expr("array_join(transform(turns, t -> concat(t.role, '\\n', t.text, '\\n')), '')")
    return formatted.select("conv_id", F.length("formatted").cast("bigint").alias("formatted_chars")).join(
        read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                    F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256")),
        "conv_id").select("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")


def benchmark_passages(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document that lie in windows of ten benchmark words."""
    found = decontamination.find_passages(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    return found.select(
        "doc_id", F.col("n_words").cast("bigint").alias("n_words"), F.size("hits").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"), F.size("near_items").alias("n_near_items"))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    return urls.judge(read_table(spark, base, "pages"))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Class of near copies and number of similar texts of every document."""
    return ngram_join.similar_documents(read_table(spark, base, "documents"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    cut = repeats.remove_repeats(read_table(spark, base, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: how many, the one with the most periods,
    and digests of all runs and of the text without their repetitions."""
    found = periodic_runs.periodic_runs(docs)
    # Ratios are compared as products of whole numbers, so that ties are exact.
    best = F.expr("""get(array_sort(runs, (a, b) -> CASE
        WHEN a.length * b.period != b.length * a.period THEN IF(a.length * b.period > b.length * a.period, -1, 1)
        WHEN a.start != b.start THEN IF(a.start < b.start, -1, 1)
        ELSE IF(a.period < b.period, -1, IF(a.period > b.period, 1, 0)) END), 0)""")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.expr("sha2(array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), ''), 256)")
        .alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def chunked_token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Token count and digests of ids and decoded bytes of every document, encoded in overlapping chunks."""
    coded = chunked_bpe.encode_and_decode(read_table(spark, base, "documents"), bpe.read_vocabulary(RANKS))
    return coded.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def whitened_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Every vector's first 32 whitened components, one row for each, learned from all vectors as whole numbers."""
    vectors = whitening.fixed_point(read_table(spark, base, "embeddings"), scale=64, offset=1_000_000)
    learned = whitening.fit(vectors)
    kind = vectors.schema["key"].dataType.simpleString()
    if not learned:
        return spark.createDataFrame([], f"vec_id {kind}, component int, n bigint, deviation bigint, whitened double, "
                                         "explained double, identity_error double")
    rows = whitening.apply(vectors, learned).select("key", "deviation", F.posexplode("whitened").alias("i", "whitened"))
    explained = F.get(F.lit(learned.explained).cast("array<double>"), F.col("i"))
    return rows.select(F.col("key").alias("vec_id"), (F.col("i") + 1).alias("component"), F.lit(learned.n).cast("bigint").alias("n"),
                       "deviation", "whitened", explained.alias("explained"), F.lit(learned.identity_error).alias("identity_error"))
