"""Exact duplicates among documents, long ones included.

A text is cut into chunks where its own content says so, hence equal texts have
equal chunks, and texts that differ in one place share all others.  Every
distinct chunk travels once, to prove that its fingerprint stands for one
string only.  From then on a text is its recipe: the ordered list of its
chunks' identifiers, a few bytes per thousand characters.  Documents are equal
when their recipes are.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logspark.llm.common import settle

#: A chunk ends after a word whose last letters fit this pattern, and has 768 to 8192 characters.
CHUNK = r"(?s).{768,8192}?(?<=[aeiouáéíóúäöü][^aeiou\s][\n.,;!?]?\s)(?<=[dgklmt][\n.,;!?]?\s)|.{1,8192}"


def chunks(text: Column, pattern: str = CHUNK) -> Column:
    """The text's chunks in order; together they are the text.  Empty for an empty text."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def with_recipes(docs: DataFrame, text: str, fingerprint: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Add ``recipe``: for each chunk its fingerprint, and a number that tells apart strings which share one.

    ``docs`` needs a column ``text_sha256``, which tells the texts apart, and must give the same rows when read again.
    """
    pieces = docs.select(F.explode(chunks(F.col(text))).alias("chunk")).select(
        fingerprint(F.col("chunk")).alias("print"), "chunk")
    distinct = pieces.groupBy("print", "chunk").agg(F.lit(1).alias("one"))
    shared = settle(distinct.groupBy("print").agg(F.count("*").alias("n")).where("n > 1").select("print"))
    plain = docs.withColumn("recipe", F.transform(
        chunks(F.col(text)), lambda c: F.struct(fingerprint(c).alias("print"), F.lit(0).alias("variant"))))
    if shared.isEmpty():
        return plain
    # Some fingerprints stand for several strings: number these and write the numbers into the recipes.
    variants = distinct.join(shared, "print", "left_semi").groupBy("print").agg(
        F.sort_array(F.collect_list("chunk")).alias("strings"))
    placed = docs.select("text_sha256", F.posexplode(chunks(F.col(text))).alias("at", "chunk")).withColumn(
        "print", fingerprint(F.col("chunk"))).join(variants, "print")
    numbers = placed.groupBy("text_sha256").agg(F.map_from_entries(F.collect_set(F.struct(
        F.col("at"), F.array_position("strings", F.col("chunk")).cast("int")))).alias("numbers"))
    return plain.join(numbers, "text_sha256", "left").withColumn("recipe", F.transform("recipe", lambda c, i: c.withField(
        "variant", F.coalesce(F.element_at("numbers", i), F.lit(0))))).drop("numbers")


def exact_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                 normalize: Callable[[Column], Column] = lambda t: t,
                 fingerprint: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when identical after ``normalize``; null counts as empty.
    Of equal texts the row with the largest id stays.  Ids should be unique:
    rows that repeat both id and text share one verdict.  A null id stays only
    in a group without other ids.  Other columns of ``docs`` are not used.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), normalize(F.coalesce(F.col(text), F.lit(""))).alias("text"))
    texts = texts.withColumn("text_sha256", F.sha2("text", 256))
    recipes = with_recipes(texts, "text", fingerprint).select("doc_id", "recipe", "text_sha256")
    # Saved before the join, so that Spark can split the rows of a recipe that very many documents share.
    groups = settle(recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1"))
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return recipes.join(groups, "recipe", "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")
