"""Drop the lines that a web site repeats on many of its pages: menus, notices, footers.

A line is judged within its host: the share of the host's pages that have it.  The
lines above a share r are at most 1/r times as many as an average page has, however
large the host, so each host's list fits in one row that its pages look lines up in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebird.sources.tables import read_table

MOST_SHARE = 0.3
LEAST_PAGES = 3
BROADCAST_HOSTS = 10_000

_UNSEEN = r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>"
_BLOCK = r"(?i)</?(address|article|aside|blockquote|br|div|dd|dl|dt|footer|form|h[1-6]|head|header|hr|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>"
_TAG = r"<[^>]*>"


def host_of(url: Column) -> Column:
    """The host of an address in lower case, without user and port; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?([^/?#:]*)", 1), F.lit("")))


def visible_lines(html: Column) -> Column:
    """The lines a reader sees, trimmed, without empty ones: blocks end lines, other tags vanish."""
    text = F.regexp_replace(F.regexp_replace(F.regexp_replace(html, _UNSEEN, ""), _BLOCK, "\n"), _TAG, "")
    return F.filter(F.transform(F.split(F.coalesce(text, F.lit("")), r"[\r\n]+"), lambda line: F.trim(line)), lambda line: line != "")


def drop_site_lines(pages: DataFrame, most_share: float = MOST_SHARE, least_pages: int = LEAST_PAGES) -> DataFrame:
    """Add ``host``, ``n_lines``, ``n_dropped`` and ``text``, the page's own lines; ``html`` is dropped.

    A line goes from all pages of a host when more than ``most_share`` of them, and
    at least ``least_pages``, have it.  Null pages have no lines; pages without a host
    form one host; repeated rows count as pages of their own; other columns pass
    through, except earlier ones of the added names.
    """
    added = ["host", "n_lines", "n_dropped", "text"]
    lined = pages.drop(*added).withColumns({"host": host_of(F.col("url")), "_lines": visible_lines(F.col("html"))}).drop("html")
    totals = lined.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    found = lined.select("host", F.explode(F.array_distinct(F.transform("_lines", lambda line: F.xxhash64(line)))).alias("line"))
    common = found.groupBy("host", "line").agg(F.count(F.lit(1)).alias("with_it")).where(F.col("with_it") >= least_pages)
    lists = (
        common.join(totals, "host").where(F.col("with_it") > most_share * F.col("pages"))
        .groupBy(F.col("host").alias("_host")).agg(F.collect_list("line").alias("_common")).checkpoint()
    )
    if lists.count() <= BROADCAST_HOSTS:
        lists = F.broadcast(lists)
    own = F.filter("_lines", lambda line: ~F.array_contains(F.coalesce("_common", F.array().cast("array<bigint>")), F.xxhash64(line)))
    return (
        lined.join(lists, F.col("host") == F.col("_host"), "left").withColumn("_own", own)
        .withColumns({
            "n_lines": F.size("_lines").cast("long"), "n_dropped": (F.size("_lines") - F.size("_own")).cast("long"), "text": F.array_join("_own", "\n"),
        })
        .drop("_host", "_common", "_lines", "_own")
    )


def pages_without_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of every page of ``pages``, without what its host repeats."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return drop_site_lines(pages).select("page_id", "host", "n_lines", "n_dropped", "text")
