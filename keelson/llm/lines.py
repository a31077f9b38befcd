"""Boilerplate lines: navigation, notices and footers that a site repeats.

A line is boilerplate on a site when the share of the site's pages that carry
it exceeds a ratio.  Pages that say the same apart from such lines are copies, and
copies alone make no line boilerplate.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.sources.locations import new_location

RATIO = 0.02
MIN_PAGES = 3


def _key(line: Column) -> Column:
    """What makes two lines equal: their text without surrounding blanks."""
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))


def _filled(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r")) != ""


def _line_keys(lines: Column | str) -> Column:
    """The keys of all lines but blank ones, once each."""
    return F.array_distinct(F.transform(F.filter(lines, _filled), _key))


# Copies are recognised by two marks in each of these orders of their word shingles.
ORDERS = (0, 0x2AAAAAAAAAAAAAAA, 0x1CCCCCCCCCCCCCCC)
SHINGLE = 3

# Texts of fewer words are copies only if they are equal: one other word is a real difference.
SHORT = 20


def _carried(pages: DataFrame, lists: DataFrame, host: str, text: str) -> DataFrame:
    """``pages`` with ``__lines``, the text split into lines, and ``__hits``, the keys
    among them that are on the list of the page's host (``site``, ``lines``)."""
    found = lists.select(F.col("site").alias("__site"), F.col("lines").alias("__listed"))
    split = pages.withColumn("__lines", F.split(text, "\n")).join(found, F.col(host) == F.col("__site"), "left")
    return split.withColumn("__hits", F.array_intersect(F.transform("__lines", _key), "__listed"))


def _xor(hashes: str, order: int) -> Column:
    return F.transform(hashes, lambda h: h.bitwiseXOR(F.lit(order).cast("long")))


def _listed(lines: DataFrame) -> DataFrame:
    return lines.groupBy("site").agg(F.collect_list("line").alias("lines"))


def _repeated(pages: DataFrame, total: DataFrame, ratio: float, min_pages: int) -> DataFrame:
    """``(site, line)``: lines on more than ``ratio`` of a site's pages (``site``, ``lines``)."""
    counts = pages.select("site", F.explode("lines").alias("line")).groupBy("site", "line").agg(F.count("*").alias("carriers"))
    often = counts.where(F.col("carriers") >= min_pages).join(total, "site").where(F.col("carriers") > ratio * F.col("total"))
    return often.select("site", "line")


def _totals(pages: DataFrame) -> DataFrame:
    return pages.groupBy("site").agg(F.count("*").alias("total"))


def _unlike_pages(pages: DataFrame, lists: DataFrame, host: str, text: str) -> DataFrame:
    """``(site, lines)``: the distinct line keys of all pages, but of only one of each
    group of copies or near copies that hold lines of their host's list.

    Copies are told by what a page says beside the lines on its host's list.  A mark
    is the word shingle there whose hash is the least or greatest, so two near copies
    share most marks, and pages that have only listed lines in common share none.
    Keeping one page for each value of each mark in turn leaves few of a group,
    however large it is, without comparing pages in pairs.
    """
    own = F.filter("__lines", lambda line: ~F.array_contains("__hits", _key(line)))
    words = F.filter(F.split(F.array_join(own, " "), r"\s+"), lambda w: w != "")
    carried = _carried(pages, lists, host, text)
    hit, site, keys = F.coalesce(F.size("__hits") > 0, F.lit(False)), F.col(host).alias("site"), _line_keys("__lines").alias("lines")
    split = carried.where(hit).select(site, F.xxhash64(text).alias("page"), words.alias("words"), keys)
    shingle = lambda word, i: F.xxhash64(word, *[F.get("words", i + k) for k in range(1, SHINGLE)])
    whole = F.slice(F.transform("words", shingle), F.lit(1), F.greatest(F.size("words") - SHINGLE + 1, F.lit(1)))
    equal = F.array(F.xxhash64(F.array_join("words", " ")))
    hashes = F.when(F.size("words") >= SHORT, whole).when(F.size("words") > 0, equal)
    hashed = split.select("site", "page", "lines", hashes.alias("hashes"))
    ordered = [_xor("hashes", k) for k in ORDERS]
    marks = {f"{end}{k}": pick(hashes) for k, hashes in enumerate(ordered) for end, pick in (("least", F.array_min), ("most", F.array_max))}
    # A page of listed lines alone is known by its whole text.
    unlike = hashed.select("site", "page", "lines", *[F.coalesce(m, "page").alias(name) for name, m in marks.items()])
    for mark in marks:
        others = [c for c in ("page", *marks, "lines") if c != mark]
        unlike = unlike.groupBy("site", mark).agg(F.min(F.struct(*others)).alias("kept")).select("site", mark, "kept.*")
    return carried.where(~hit).select(site, keys).unionByName(unlike.select("site", "lines"))


def boilerplate(
    pages: DataFrame, host: str, text: str, ratio: float = RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """``(site, lines)``: the keys of each host's boilerplate lines.

    First a host's pages that carry a line are divided by all its pages.  Without the
    lines that exceed ``ratio``, copies of a page can be told from pages that merely
    share a menu.  Then the lines are counted again with copies as about one page,
    since a page copied many times says nothing about its lines and hides those of
    the others.  A host has at most (mean distinct lines per page) / ratio such lines,
    so its list stays short however many pages it has.
    """
    spark = pages.sparkSession
    known = pages.where(F.col(host).isNotNull() & F.col(text).isNotNull())
    keys = known.select(F.col(host).alias("site"), _line_keys(F.split(text, "\n")).alias("lines"))
    stored = {name: new_location(spark, name) for name in ("repeated_lines", "unlike_pages")}
    _listed(_repeated(keys, _totals(keys), ratio, min_pages)).write.parquet(stored["repeated_lines"])
    _unlike_pages(known, spark.read.parquet(stored["repeated_lines"]), host, text).write.parquet(stored["unlike_pages"])
    unlike = spark.read.parquet(stored["unlike_pages"])
    return _listed(_repeated(unlike, _totals(unlike), ratio, min_pages))


def drop_boilerplate(
    pages: DataFrame, host: str = "source", text: str = "text", ratio: float = RATIO, min_pages: int = MIN_PAGES, counter: str | None = None
) -> DataFrame:
    """``pages`` with boilerplate lines taken out of ``text``; with ``counter``,
    the number taken from each page is added as a last column of that name, in
    place of one that ``pages`` may have.

    Every row stays; a page made of boilerplate alone ends up with an empty
    text.  Blank lines stay.  A NULL text stays NULL, and pages without a host
    are left as they are, since they have no site to compare with.  Repeated rows
    are copies of one page.  An empty table gives an empty result.  The list of
    boilerplate is stored first, so that Spark knows its size and sends it to
    all executors only if it is small; otherwise both sides are joined on host,
    and adaptive execution splits a host that holds much of the table.
    """
    spark = pages.sparkSession
    at = new_location(spark, "boilerplate")
    boilerplate(pages, host, text, ratio, min_pages).write.parquet(at)
    kept = F.filter("__lines", lambda line: ~F.array_contains("__hits", _key(line)))
    hit = F.size("__hits") > 0
    changed = F.when(hit, F.array_join("__kept", "\n")).otherwise(F.col(text))
    taken = F.when(hit, F.size("__lines") - F.size("__kept")).otherwise(0)
    return (
        _carried(pages, spark.read.parquet(at), host, text)
        .withColumn("__kept", F.when(hit, kept))
        .select(*(changed.alias(c) if c == text else F.col(c) for c in pages.columns if c != counter), *([taken.alias(counter)] if counter else []))
    )


def documents_without_boilerplate(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with the lines that their source repeats taken out."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return drop_boilerplate(docs, counter="lines_dropped").select("doc_id", "source", "lines_dropped", "text")
