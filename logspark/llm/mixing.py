"""Mixing sources to target weights.

Each source gets a share of the mix by its weight.  A source whose share
exceeds its size gives whole copies of all its documents first; what is left
of the share is drawn by Pareto order sampling: every document has a random
number u and an inclusion probability p, and the documents with the smallest
ranks (u / (1 - u)) / (p / (1 - p)) are taken until their words fill the rest.
The draw depends on ids and a seed alone, so a rerun gives the same mix.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logspark.llm.common import WORD, settle, words
from logspark.operators.joins import broadcast_if_small

MAX_COPIES = 2
#: Slices of a source's ranks; only the slice in which the source fills up is sorted.
SLICES = 4096
#: Tables of sources travel to the documents up to this many rows, else both are shuffled.
SOURCES_BROADCAST = 100_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def variety(text: Column) -> Column:
    """The share of a text's words that occur in it for the first time, 0.05 at least: low for lists and repetitions."""
    found = words(text)
    return F.greatest(F.coalesce(F.try_divide(F.size(F.array_distinct(found)), F.size(found)), F.lit(0.0)), F.lit(0.05))


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """Give the sources, in code point order and null last, the weights in turn."""
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place + 1))


def targets(sources: DataFrame, share: float, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to rows of ``(source, source_size, weight)``.

    The targets sum up to ``share`` times all sizes and follow the weights,
    but none exceeds ``max_copies`` times its source's size; what a full source
    leaves goes to the others by weight.  Sources fill up in the order of limit
    per weight, so one pass in that order finds which are full.  The table has
    one row per source.
    """
    limit = (max_copies * F.col("source_size")).cast("double")
    order = Window.orderBy((limit / F.col("weight")).asc(), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) * share - F.coalesce(
        F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    ranked = sources.withColumn("level", level).withColumn("full", F.col("level") * F.col("weight") >= limit)
    open_level = F.min(F.when(~F.col("full"), F.struct(limit / F.col("weight"), F.col("level")))).over(every)["level"]
    return ranked.withColumn("target", F.when(F.col("full"), limit).otherwise(
        open_level * F.col("weight"))).drop("level", "full")


def edge_slices(slices: DataFrame) -> DataFrame:
    """``(edge_of, edge, before)``: the slice in which a source reaches its rest, and the words in those below it.

    ``slices`` has rows ``(of, slice, rest, words)``.  A source that draws less
    than half a word takes no document, so it has no such slice.
    """
    before = F.coalesce(F.sum("words").over(Window.partitionBy("of").orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    return slices.withColumn("before", before).where(
        "rest >= 0.5 AND before <= rest AND before + words > rest").select(
        F.col("of").alias("edge_of"), F.col("slice").alias("edge"), "before")


def mix_sources(docs: DataFrame, share: float = 1.5, weights: DataFrame | None = None, text: str = "text",
                source: str = "source", doc_id: str = "doc_id", affinity: Column | None = None,
                seed: int = 7, draw_by: str | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``source_size``, ``target``, ``copies``, ``taken``.

    ``copies`` says how often the mix holds the document, at most twice, and
    ``taken`` is that times its size in words.  ``weights`` has a row
    ``(source, weight)`` per source, weights above 0; the call fails if one is
    missing.  By default they are 3, 1 and 2 in turn.  ``affinity`` (above 0, by default alike for all) raises a document's odds
    in the draw.  Documents without words take no part in it: they get the
    whole copies only.  ``draw_by`` names the column that the random numbers
    come from, by default the id.  Null sources form one source.  Rows that repeat an id
    and text are separate documents, ordered arbitrarily among themselves.
    """
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
        # From 1 to 2^52 in 2^52 + 1: never 0 or 1.
        ((F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(draw_by or doc_id)), 12) + 1) / F.lit(2.0**52 + 1)).alias("u"),
        (F.lit(1.0) if affinity is None else affinity.cast("double")).alias("affinity"))
    sized = settle(rows)
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = cyclic_weights(sums) if weights is None else sums.join(
        weights, sums.source.eqNullSafe(weights.source), "left").select(
        sums.source, "source_size", F.coalesce("weight", F.raise_error(F.concat(
            F.lit("no weight for source "), F.coalesce(sums.source, F.lit("null")))).cast("double")).alias("weight"))
    plan = targets(weighted, share)
    whole = F.least(F.floor(F.col("target") / F.col("source_size")), F.lit(MAX_COPIES))
    plan = settle(plan.withColumn("whole", F.when(F.col("source_size") > 0, whole).otherwise(0)).withColumn(
        "rest", F.col("target") - F.col("whole") * F.col("source_size")))

    # Inclusion odds: the share of the source that the draw has to take, raised or lowered by affinity.
    p = F.col("rest") / F.greatest("source_size", F.lit(1))
    odds = F.greatest(p, F.lit(1e-12)) / F.greatest(1 - p, F.lit(1e-12)) * F.col("affinity")
    rank = F.col("u") / (1 - F.col("u")) / odds
    part = F.floor(rank / (1 + rank) * SLICES)
    keep = plan.select(F.col("source").alias("of"), "source_size", "target", "whole", "rest")
    drawn = sized.join(broadcast_if_small(keep, SOURCES_BROADCAST), F.col("source").eqNullSafe(F.col("of"))).withColumns(
        {"rank": rank, "slice": part})

    # Slices below the one in which the rest is reached are taken whole.
    slices = drawn.groupBy("of", "slice", "rest").agg(F.sum("size").alias("words"))
    edges = settle(edge_slices(slices))
    placed = drawn.join(broadcast_if_small(edges, SOURCES_BROADCAST), F.col("source").eqNullSafe(F.col("edge_of")), "left")
    inside = placed.where("slice = edge")
    run = Window.partitionBy("source").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    # The last document is taken when that comes nearer to the target than leaving it.
    filled = F.col("before") + F.coalesce(F.sum("size").over(run), F.lit(0)) + F.col("size") / 2
    taken = F.when(F.col("size") > 0, F.col("extra").cast("int")).otherwise(0)
    return inside.withColumn("extra", filled <= F.col("rest")).unionByName(
        placed.where("edge IS NULL OR slice <> edge").withColumn(
            "extra", F.coalesce(F.col("slice") < F.col("edge"), F.col("rest") >= 0.5))
    ).withColumn("copies", (F.col("whole") + taken).cast("int")).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
