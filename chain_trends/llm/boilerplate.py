"""Dropping lines that repeat across the pages of a web site.

For every host, the share of its pages that hold a line tells boilerplate
(menus, notices, scripts) from content: lines on more than a given share of
the host's pages go.  A line that is common on one site may be content on
another.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chain_trends.llm.common import small_side, text_or_empty

# Templates rarely stand on all pages of a site: the sentence that most sites share is typically on an eighth of a
# site's pages, other repeated sentences on 4 to 7 %, while nearly nine of ten lines are on a single page.
MAX_SHARE = 0.05
MIN_PAGES = 3  # on a small site, two pages may share a line by chance
BROADCAST_HOSTS = 8_000  # each with a list of lines
#: A comment, script or style up to its end, or to the end of the page; what is left of its last tag goes as a tag.
HIDDEN = r"(?is)<!--.*?(?:--|\z)|<(script|style)\b.*?(?:</\1|\z)"


def host_of(url: Column) -> Column:
    """The host of ``url`` in lower case; null if there is none."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def page_text(html: Column) -> Column:
    """The visible text of ``html``: one line for each run of text between tags, without comments, scripts and styles."""
    hidden = F.regexp_replace(text_or_empty(html), HIDDEN, "<")
    parts = F.split(F.concat(F.lit(">"), hidden), "<")
    text = lambda part: F.trim(F.replace(F.substr(part, F.locate(">", part) + 1), F.lit("\n"), F.lit(" ")))
    return F.array_join(F.filter(F.transform(parts, text), lambda line: line != ""), "\n")


def without_boilerplate(
    pages: DataFrame, host_col: str = "host", text_col: str = "text", max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES
) -> DataFrame:
    """``pages`` with boilerplate lines taken out of ``text_col``, plus ``dropped_lines``.

    A line goes if at least ``min_pages`` pages of the host hold it and
    these are more than ``max_share`` of the host's pages.  At most (lines
    per page) / ``max_share`` lines of a host can pass that bar, so each
    host's list stays short however many pages it has.  Lines compare as
    stored, repeats on a page count once, empty lines stay.  Pages without a
    host keep their text; a null text stays null.  A column ``dropped_lines``
    that ``pages`` has already is replaced.
    """
    lines = F.split(F.col(text_col), "\n")
    held = pages.where(F.col(host_col).isNotNull()).select(F.col(host_col).alias("_host"), F.array_distinct(lines).alias("lines"))
    # The empty line stands for the page itself: every page counts it once, whether it has one or not.
    counted = (
        held.select("_host", F.explode(F.array_union(F.coalesce("lines", F.array().cast("array<string>")), F.array(F.lit("")))).alias("line"))
        .groupBy("_host", "line")
        .agg(F.count("*").alias("pages"))
        .where((F.col("pages") >= min_pages) | (F.col("line") == ""))
        .checkpoint()
    )
    totals = counted.where("line = ''").select("_host", F.col("pages").alias("all_pages"))
    common = (
        counted.where("line != ''").join(totals, "_host").where(F.col("pages") > max_share * F.col("all_pages"))
        .groupBy("_host").agg(F.collect_list("line").alias("_common")).checkpoint()
    )
    named = lambda name: F.col("page").getField(name)
    packed = pages.select(F.struct("*").alias("page"), F.col(host_col).alias("_host"), F.col(text_col).alias("_text"), lines.alias("_lines"))
    joined = packed.join(small_side(common, BROADCAST_HOSTS), "_host", "left")
    kept = F.filter("_lines", lambda line: ~F.array_contains("_common", line))
    changed = F.when(F.col("_common").isNull(), F.col("_text")).otherwise(F.array_join(kept, "\n"))
    dropped = F.when(F.col("_common").isNull() | F.col("_text").isNull(), 0).otherwise(F.size("_lines") - F.size(kept))
    done = joined.select("page", changed.alias("_changed"), dropped.alias("_dropped"))
    others = [name for name in pages.columns if name != "dropped_lines"]
    return done.select(*[(F.col("_changed") if name == text_col else named(name)).alias(name) for name in others], F.col("_dropped").alias("dropped_lines"))
