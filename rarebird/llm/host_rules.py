"""Judge hosts by how often their documents break quality rules.

A host with three documents says little, one with a million says a lot: each host's
failure rate is drawn toward the rate of all hosts by a beta prior fitted to the
hosts themselves.  Hosts whose shrunk rate stays high lose all their documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebird.llm.text_measures import COUNTS, text_counts
from rarebird.sources.tables import read_table

BROADCAST_HOSTS = 100_000


def too_short_or_repetitive() -> Column:
    """Under 20 words, or over 30% of them in passages that the text repeats."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def breaks_a_rule() -> Column:
    """The rules that count against a host: the above, over a tenth of symbols, or over a third of lines repeated."""
    return too_short_or_repetitive() | (10 * F.col("n_symbols") > F.col("word_chars")) | (3 * F.col("n_dup_lines") > F.col("n_lines"))


def host_verdicts(judged: DataFrame, most_failing: float = 0.5) -> DataFrame:
    """One row per host of ``judged`` (``host``, ``failed``): its documents, failures, shrunk rate and verdict.

    The prior's mean is the overall rate.  Its weight, in documents, follows from how
    much the hosts' rates differ beyond chance; with one host, or hosts that don't
    differ, the prior outweighs any host.
    """
    hosts = judged.groupBy("host").agg(F.count(F.lit(1)).alias("docs"), F.sum(F.col("failed").cast("long")).alias("failures"))
    rate = F.col("failures") / F.col("docs")
    overall = hosts.agg(
        (F.sum("failures") / F.sum("docs")).alias("mean"), F.sum("docs").alias("n"), F.count(F.lit(1)).alias("h"),
        F.sum(F.col("docs") * rate * rate).alias("square"), (F.sum(F.col("docs") * F.col("docs")) / F.sum("docs")).alias("size"),
    )
    chance = F.col("mean") * (1 - F.col("mean"))
    # Variance between hosts: what is left of the weighted variance of rates after sampling noise.
    between = (F.col("square") - F.col("n") * F.col("mean") * F.col("mean") - (F.col("h") - 1) * chance) / F.greatest(F.col("n") - F.col("size"), F.lit(1.0))
    prior = overall.select("mean", F.greatest(chance / F.greatest(between, F.lit(1e-9)) - 1, F.lit(1.0)).alias("weight"))
    shrunk = (F.col("failures") + F.col("mean") * F.col("weight")) / (F.col("docs") + F.col("weight"))
    return hosts.crossJoin(F.broadcast(prior)).select("host", "docs", "failures", shrunk.alias("host_rate"), (shrunk <= most_failing).alias("host_kept"))


def apply_host_rules(documents: DataFrame, host: str = "source", most_failing: float = 0.5) -> DataFrame:
    """Measure every text, judge the hosts, and give each document its host's verdict.

    Adds the counts of :mod:`rarebird.llm.text_measures`, ``base_failed``,
    ``host_rate`` and ``kept``; ``text`` is dropped, other columns pass through, and
    earlier columns of these names are replaced.  A null text has no words and so
    fails; rows with a null host are one host; an empty table gives an empty result.
    """
    added = [*COUNTS, "base_failed", "host_rate", "kept"]
    counted = documents.drop(*added).withColumn("_counts", F.arrow_udf(text_counts, ", ".join(f"{c} long" for c in COUNTS))("text"))
    measured = (
        counted.select(*[c for c in counted.columns if c not in ("text", "_counts")], "_counts.*")
        .withColumn("base_failed", too_short_or_repetitive()).checkpoint()
    )
    hosts = host_verdicts(measured.select(F.col(host).alias("host"), breaks_a_rule().alias("failed")), most_failing)
    hosts = hosts.select(F.col("host").alias("_host"), "host_rate", F.col("host_kept").alias("_host_kept")).checkpoint()
    if hosts.count() <= BROADCAST_HOSTS:
        hosts = F.broadcast(hosts)
    return (
        measured.join(hosts, F.col(host).eqNullSafe(F.col("_host")), "left")
        .withColumn("kept", ~F.col("base_failed") & F.col("_host_kept")).drop("_host", "_host_kept")
    )


def documents_by_host_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document of ``documents``; its source stands for its host."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return apply_host_rules(docs).select("doc_id", *COUNTS, "base_failed", "kept", "host_rate")
