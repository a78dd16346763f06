"""The operators applied to whole tables of a folder, with production parameters.

Each function takes a session and the folder that holds ``documents.parquet``,
``pages.parquet`` and ``embeddings.parquet`` and returns one row per document,
page or vector; ``repaired_conversations`` takes a table of turns.  Where an
operator gives texts, ids or spans, the function returns digests of them, which
are small to keep and easy to compare between runs.
"""

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logspark.llm import (
    bpe,
    chats,
    clusters,
    copies,
    embeddings,
    licenses,
    mixing,
    personal,
    quality,
    repeats,
    similar,
    tokens,
    urls,
)

TOKEN_LIMIT = 1024


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of each document's text, and whether to keep it by its own and its source's quality."""
    return quality.document_verdicts(table(spark, tables_dir, "documents").select("doc_id", "text", "source")).select(
        "doc_id", "quality.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a mix half again as large as the corpus takes each document, sources weighing 3, 1 and 2 in turn.

    Of a source's documents, varied ones are more likely to be drawn than repetitive ones.
    """
    return mixing.mix_sources(table(spark, tables_dir, "documents"), share=1.5, affinity=mixing.variety(F.col("text")))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 1024 tokens."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return tokens.count_tokens(docs, tokenizer_file()).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def encoded(docs: DataFrame) -> DataFrame:
    """Per document the number of its tokens and digests of its ids and of the text decoded from them."""
    return docs.select("doc_id", bpe.encode_and_decode(F.col("text"), tokenizer_file()).alias("found")).select(
        "doc_id", (F.octet_length("found.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("found.ids", 256).alias("ids_sha256"), F.sha2("found.decoded", 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again."""
    return encoded(table(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind and the spans."""
    found = table(spark, tables_dir, "documents").select(
        "doc_id", personal.find_personal_data(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s.kind.isin(*personal.BASE_KINDS))
    return found.select("doc_id", *map(count, personal.BASE_KINDS),
                        F.sha2(personal.spans_text(base), 256).alias("base_sha256"),
                        personal.spans_text(F.col("found")).alias("spans"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to allow or block each page, and the site rule that decided."""
    return urls.judge_urls(table(spark, tables_dir, "pages"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of exact copies and the one that stays."""
    return copies.exact_copies(table(spark, tables_dir, "documents"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in each document: where they stand, their labels, and how freely the text may be used."""
    found = table(spark, tables_dir, "documents").select(
        "doc_id", licenses.find_licenses(F.col("text")).alias("found")).select("doc_id", "found.*")
    at = F.transform("places", lambda p: p.word)
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(at).alias("first_word"),
        F.array_max(at).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform("places", lambda p: p.label))), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")


def document_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near duplicates, by the smallest id in it."""
    return similar.near_duplicates(table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats strings of 200 bytes found elsewhere, and a digest of the rest."""
    found = repeats.remove_repeats(table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def vector_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's near duplicates of the same label: how many, their group, and the one that stays."""
    return embeddings.near_vectors(table(spark, tables_dir, "embeddings"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's cluster of 40, how far it lies from the centroid, and a digest of that."""
    found = clusters.cluster_vectors(table(spark, tables_dir, "embeddings"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the texts of each conversation, joined by line feeds; its stretches come in order."""
    now, digest = None, None
    for batch in batches:
        done = []
        for conv_id, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text"))):
            if digest is None or conv_id != now:
                done += [] if digest is None else [(now, digest.hexdigest())]
                now, digest, between = conv_id, hashlib.sha256(), b""
            if text is not None:
                digest.update(between + text.encode())
                between = b"\n"
        yield pa.record_batch({"conv_id": pa.array([c for c, _ in done], batch.schema.field("conv_id").type),
                               "repaired_sha256": pa.array([d for _, d in done], pa.string())})
        kind = batch.schema.field("conv_id").type
    if digest is not None:
        yield pa.record_batch({"conv_id": pa.array([now], kind), "repaired_sha256": pa.array([digest.hexdigest()])})


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Faults of each conversation, the cheapest edits that mend it, their cost, and a digest of the result."""
    found = chats.repair_conversations(turns).withColumn("text", F.when(F.size("messages") > 0, F.array_join(
        F.transform("messages", lambda m: F.concat(m.role, F.lit(":"), m.text)), "\n")))
    letters = {"blank": "b", "duplicate": "d", "truncated": "[SUAX]"}
    counts = {name: F.regexp_count("turns", F.lit(letter)).cast("long") for name, letter in letters.items()}
    gaps = lambda first, last, n: F.coalesce(last - first + 1 - n, F.lit(0)).alias("gaps")
    result = ["conv_id", "gaps", *counts, "illegal", "cost", "audit", "repaired_sha256"]
    found = found.withColumns(counts)
    whole = found.where("NOT split").select(
        "*", gaps(F.col("first_turn"), F.col("last_turn"), F.col("n_turns")),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("repaired_sha256")).select(result)

    # Of conversations in several stretches, neighbours across their borders count too.
    split = found.where("split")
    order = Window.partitionBy("conv_id").orderBy("part")
    before = F.lag(F.element_at("roles", -1)).over(order)
    borders = split.select(
        "*", (before.isNotNull() & ~F.concat(F.left(before, F.lit(1)), F.left(F.get("roles", F.lit(0)), F.lit(1))).isin(
            *chats.LEGAL)).cast("long").alias("clash"),
        F.coalesce(F.lag("last_turn").over(order) == F.col("first_turn"), F.lit(False)).cast("long").alias("shared"))
    joined = borders.groupBy("conv_id").agg(
        gaps(F.min("first_turn"), F.max("last_turn"), F.sum(F.col("n_turns") - F.col("shared"))),
        *[F.sum(c).alias(c) for c in counts], F.sum(F.col("illegal") + F.col("clash")).alias("illegal"),
        F.sum("cost").alias("cost"), F.array_join(F.transform(
            F.array_sort(F.collect_list(F.struct("part", "audit"))), lambda s: s.audit), "").alias("audit"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    digests = split.select("conv_id", "part", "text").repartition("conv_id").sortWithinPartitions(
        "conv_id", "part").mapInArrow(_digests, f"conv_id {kind}, repaired_sha256 string").withColumnRenamed("conv_id", "id")
    return whole.unionByName(joined.join(digests, F.col("conv_id").eqNullSafe(F.col("id"))).select(result))
