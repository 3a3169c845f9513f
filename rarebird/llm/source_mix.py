"""Mix documents from many sources so that each source supplies a target number of words.

Every document draws a random key from a hash of its id.  In key order, a source
gives whole passes over its documents first, then the documents before a cut, and
the document at the cut gives just the words that are missing.  The cut follows from
running sums over key ranges and an exact sort of the one range that holds it, so no
task ever sees a whole source and the texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarebird.operators.ordering import ordered_prefix
from rarebird.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
KEY_RANGES = 4096
BROADCAST_SOURCES = 100_000
BEFORE_SPACE = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
_PLAN = ("_mix_source", "_mix_passes", "_mix_cut_key", "_mix_at_key", "_mix_last_words")


def source_targets(sizes: DataFrame, weights: Sequence[int], most_passes: int) -> DataFrame:
    """Share the total size among sources by weight, none above ``most_passes`` times its own size.

    ``sizes`` has ``source`` and ``source_size``.  Sources in code-point order, null
    last, take the weights in turn.  What a full source cannot take goes to the
    others by weight.  Adds ``target``.
    """
    ranked = ordered_prefix(sizes, [], [F.col("source").asc_nulls_last()], index_col="rank")
    cycle = F.array(*[F.lit(int(w)) for w in weights])
    weighed = ranked.select(
        "source", "source_size", "rank",
        F.element_at(cycle, F.pmod(F.col("rank") - 1, F.lit(len(weights))).cast("int") + 1).cast("long").alias("weight"),
        (F.col("source_size") * most_passes).alias("limit"),
    )
    # Sources fill up in the order of limit per weight.  With the first i of them full,
    # the others get (total - their limits) / (their weights' rest) per unit of weight;
    # the largest of these levels is the one at which nothing exceeds its limit.
    filled = ordered_prefix(weighed, [], [F.col("limit") / F.col("weight"), F.col("rank")], ["limit", "weight"], "order")
    total = sizes.agg(F.sum("source_size").alias("t")).crossJoin(weighed.agg(F.sum("weight").alias("w")))
    level = filled.crossJoin(F.broadcast(total)).agg(
        F.max((F.col("t") - F.col("limit_cum") + F.col("limit")) / (F.col("w") - F.col("weight_cum") + F.col("weight"))).alias("level")
    )
    return weighed.crossJoin(F.broadcast(level)).select(
        "source", "source_size", F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target")
    )


def mix_sources(
    documents: DataFrame,
    weights: Sequence[int] = (5, 2, 1),
    most_passes: int = 3,
    seed: int = 17,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` (words the mix takes, repeats counted).

    ``documents`` has ``doc_id``, ``text`` and ``source``; other columns pass through,
    except earlier columns with the four names above, which are replaced.  A null text
    has no words; a null source is a source of its own; documents without an id are told apart
    by their text; those of equal id share their key, and at the cut they share the missing words in proportion to size.  An
    empty table gives an empty result.  The same input gives the same mix however it is
    partitioned.
    """
    result = ("size", "source_size", "target", "taken")
    keyed = documents.drop(*result).withColumns({
        "_mix_size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
        "_mix_key": F.when(F.col("doc_id").isNull(), F.xxhash64(F.lit(seed), F.col("text"))).otherwise(F.xxhash64(F.lit(seed), F.col("doc_id"))),
    }).withColumn("_mix_range", F.shiftright("_mix_key", 64 - KEY_RANGES.bit_length() + 1))

    ranges = keyed.groupBy("source", "_mix_range").agg(F.sum("_mix_size").alias("words"), F.count(F.lit(1)).alias("rows")).checkpoint()
    sources = ranges.groupBy("source").agg(F.sum("words").alias("source_size")).checkpoint()
    budgets = source_targets(sources, weights, most_passes).select(
        F.col("source").alias("owner"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0).cast("long").alias("passes"),
    ).withColumn("rest", F.round("target").cast("long") - F.col("passes") * F.col("source_size")).checkpoint()

    # The range of keys in which each source's rest runs out, then the key itself.
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("_mix_range"))
    cut_range = (
        ranges.select("source", "_mix_range", "words", upto.alias("upto"))
        .join(budgets, F.expr("source <=> owner")).where("rest > 0 AND upto >= rest AND upto - words < rest")
        .select(F.col("owner").alias("cut_source"), F.col("_mix_range").alias("cut_range"), (F.col("rest") - F.col("upto") + F.col("words")).alias("missing"))
    )
    few = sources.count() <= BROADCAST_SOURCES
    small = F.broadcast if few else (lambda df: df)
    in_range = keyed.select("source", "_mix_range", "_mix_key", "_mix_size").join(
        small(cut_range), F.expr("source <=> cut_source AND _mix_range = cut_range")
    )
    by_key = in_range.groupBy("cut_source", "_mix_key", "missing").agg(F.sum("_mix_size").alias("at_key"))
    reached = F.sum("at_key").over(Window.partitionBy("cut_source").orderBy("_mix_key"))
    cuts = (
        by_key.withColumn("reached", reached).where("reached >= missing AND reached - at_key < missing")
        .select("cut_source", F.col("_mix_key").alias("cut_key"), "at_key", (F.col("missing") - F.col("reached") + F.col("at_key")).alias("last_words"))
    )
    plan = budgets.join(cuts, F.expr("owner <=> cut_source"), "left").select(
        F.col("owner").alias("_mix_source"), "source_size", "target", *[F.col(c.removeprefix("_mix_")).alias(c) for c in _PLAN[1:]]
    ).checkpoint()
    extra = (
        F.when(F.col("_mix_key") < F.col("_mix_cut_key"), F.col("_mix_size"))
        .when(F.col("_mix_key") == F.col("_mix_cut_key"), F.floor(F.col("_mix_last_words") * F.col("_mix_size") / F.col("_mix_at_key")))
        .otherwise(0)
    )
    return (
        keyed.join(small(plan), F.expr("source <=> _mix_source"), "left")
        .withColumns({"size": F.col("_mix_size"), "taken": (F.col("_mix_passes") * F.col("_mix_size") + extra).cast("long")})
        .drop(*_PLAN, "_mix_size", "_mix_key", "_mix_range")
    )


def repeat_taken(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it was taken, the last copy cut to the words still due.

    A cut copy is the text up to its last word due.  Drops the columns that
    :func:`mix_sources` added.
    """
    copies = F.ceil(F.col("taken") / F.col("size")).cast("int")
    due = (F.col("taken") - (F.col("_copy") - 1) * F.col("size")).cast("int")
    text = F.when(due >= F.col("size"), F.col("text")).otherwise(
        F.array_join(F.slice(F.split("text", BEFORE_SPACE), F.lit(1), F.greatest(due, F.lit(0))), "")
    )
    return (
        mixed.where("taken > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), copies)))
        .withColumn("text", text).drop("_copy", "size", "source_size", "target", "taken")
    )


def documents_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document of ``documents``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
