"""From raw documents to token ids for training, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a table, which is written
as Parquet and read again as the next stage's documents.  All but the last keep
the columns of ``documents``.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logspark.llm import bpe, copies, mixing, quality, similar
from logspark.llm.common import checkpoint_dir, fresh_name, settle
from logspark.llm.queries import table, tokenizer_file
from logspark.operators.joins import broadcast_if_small


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that fail the quality rules or whose source does."""
    verdict = fresh_name(docs, "quality")
    return quality.judge_documents(docs, into=verdict).where(F.col(verdict).kept).select(docs.columns)


def with_rows(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a key that only rows with the same values in all columns share, and give its name.

    It is never null, and sorts by ``doc_id`` first.
    """
    row = fresh_name(docs, "row")
    rest = F.struct(*[F.sha2("text", 256).alias(c) if c == "text" else F.col(c) for c in docs.columns])
    return docs.withColumn(row, F.struct("doc_id", F.unhex(F.sha2(F.to_json(rest), 256)).alias("digest"))), row


def keep_once(docs: DataFrame, row: str, verdicts: DataFrame) -> DataFrame:
    """The documents that stay by ``verdicts``, a table ``(row, stays)``; of repeated rows one."""
    listed = settle(verdicts.groupBy(F.col("row").alias(row)).agg(
        F.min("stays").alias("stays"), F.count("*").alias("n")).where("NOT stays OR n > 1"))
    kept = docs.join(broadcast_if_small(listed.select(row), 200_000), row, "left_anti")
    repeated = listed.where("stays").select(row)
    if not repeated.isEmpty():
        kept = kept.unionByName(docs.join(broadcast_if_small(repeated, 200_000), row, "left_semi").dropDuplicates([row]))
    return kept.drop(row)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, the one with the largest id."""
    docs, row = with_rows(docs)
    return keep_once(docs, row, copies.exact_copies(docs, doc_id=row).select(
        F.col("doc_id").alias("row"), F.col("kept").alias("stays")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id; null comes last."""
    docs, row = with_rows(docs)
    place = fresh_name(docs, "place")
    found = similar.near_duplicates(docs.withColumn(place, F.struct(
        F.col("doc_id").isNull().alias("unnamed"), F.col(row).alias("row"))), doc_id=place)
    return keep_once(docs, row, found.select("doc_id.row", (F.col("component_id") == F.col("doc_id")).alias("stays")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their weights."""
    columns = docs.columns
    docs, row = with_rows(docs)
    times, more = fresh_name(docs, "times"), fresh_name(docs, "more")
    # Rows that repeat each other share their copies evenly; what is left over is made from one of them.
    drawn = settle(mixing.mix_sources(docs, doc_id=row, draw_by="doc_id").groupBy(F.col("doc_id").alias(row)).agg(
        F.sum("copies").alias("copies"), F.count("*").alias("n")).where("copies > 0").select(
        row, F.expr("int(copies div n)").alias(times), F.expr("int(copies % n)").alias(more)))
    found = docs.join(broadcast_if_small(drawn, 500_000), row)
    if not (uneven := drawn.where(F.col(more) > 0)).isEmpty():
        left_over = docs.join(broadcast_if_small(uneven, 500_000), row).dropDuplicates([row])
        found = found.unionByName(left_over.withColumn(times, F.col(more)))
    return found.withColumn(times, F.explode(F.array_repeat(F.lit(1), F.col(times)))).select(columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    coded = docs.select("doc_id", "source", "text", bpe.encode_and_decode(F.col("text"), tokenizer_file()).alias("coded"))
    return coded.select("doc_id", "source", "coded.ids", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
                        (F.col("coded.decoded") == F.coalesce("text", F.lit(""))).alias("decodes"))


STAGES = [
    ("quality rules", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; each result is saved in the shared checkpoint folder."""
    docs = table(spark, sf_dir, "documents")
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
