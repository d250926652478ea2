"""Quality rules for text: per-document counts and cross-document line frequency.

Everything here is built from DataFrame functions.  Menus, footers and notices
repeat on many pages of a host.  Lines are normalised and hashed, the
distinct documents that hold each hash are counted per host, and lines above the
limits are boilerplate, unless the pages that hold them are mostly made of such
lines: those are near copies of one page, and their text is not boilerplate.  A
document with little else left is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.joins import BROADCAST_ROWS, observed, sized, stored

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

MAX_SHARE = 0.005
MAX_DOCS = 100
MIN_DOCS = 20
MIN_USUAL_DOCS = 5
MAX_COPIED = 0.5
MIN_LEFT = 0.3
MAX_HOST_LINES = 1_000

# Working columns beside those of the documents, which may have any names.
WORDS, LINES, MARKS = "_line_quality_words", "_line_quality_lines", "_line_quality_marks"
BESIDE = ["_line_quality_host", "_line_quality_page", "_line_quality_frequent"]


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), "")


def repeated_window_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur twice or more.

    Windows are sorted by (hash, position), so equal ones are neighbours; the
    positions of those with an equal neighbour are sorted again, and each adds
    the words up to the next position, three at most.
    """
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _with(placed, lambda s: _with(
            F.sort_array(F.transform(
                F.filter(s, lambda w, k: (w["h"] == F.get(s, k - 1)["h"]) | (w["h"] == F.get(s, k + 1)["h"])),
                lambda w: w["i"],
            )),
            lambda at: F.aggregate(
                F.transform(at, lambda p, k: F.least(F.coalesce(F.get(at, k + 1) - p, F.lit(3)), F.lit(3))),
                F.lit(0), lambda total, n: total + n,
            ),
        ))

    counted = _with(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(F.size(words) < 4, 0).otherwise(counted)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``use``."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (all long).

    A null text counts as empty.  n_dup_lines counts lines with a word that
    equal an earlier line.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(f"[^{SPACES}]")))
    return docs.withColumns({WORDS: words_of(text), LINES: lines}).withColumns({
        "n_words": F.size(WORDS).cast("long"),
        "word_chars": F.length(F.translate(text, SPACES, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size(LINES) - F.size(F.array_distinct(LINES))).cast("long"),
        "n_repeat_words": repeated_window_words(F.col(WORDS)).cast("long"),
    }).drop(WORDS, LINES)


def line_marks(text: Column) -> Column:
    """Hash ``h`` and length ``n`` of each line, ignoring A-Z case, digits, punctuation and spacing; blank lines have 0."""
    bare = F.translate(text, UPPER + SPACES.replace("\n", "") + "0123456789.,;:!?\"'()-", LOWER)
    return F.transform(F.split(bare, "\n"), lambda line: F.struct(
        F.when(line == "", F.lit(0)).otherwise(F.xxhash64(line)).alias("h"), F.length(line).alias("n")
    ))


def page_key(marks: Column) -> Column:
    return F.xxhash64(marks)


def distinct_pages(docs: DataFrame, host_col: str, text_col: str) -> DataFrame:
    """Columns host and marks (of the lines), once for all copies of a text on a host."""
    return docs.select(
        F.col(host_col).alias("host"), line_marks(F.coalesce(F.col(text_col), F.lit(""))).alias("marks")
    ).distinct()


def lines_of(pages: DataFrame) -> DataFrame:
    """Columns host, page (key), letters (of all its lines), h and n: each distinct line of a page that is not blank."""
    # What belongs to the page is worked out before its lines become rows, not once per line.
    return pages.select("host", page_key(F.col("marks")).alias("page"), F.array_distinct("marks").alias("lines")).select(
        "host", "page", F.aggregate("lines", F.lit(0), lambda total, line: total + line["n"]).alias("letters"), "lines"
    ).select("host", "page", "letters", F.inline("lines")).where("h <> 0")


def frequent_lines(
    pages: DataFrame, *, max_share: float = MAX_SHARE, max_docs: int = MAX_DOCS, min_docs: int = MIN_DOCS,
    min_usual_docs: int = MIN_USUAL_DOCS, max_copied: float = MAX_COPIED,
) -> DataFrame:
    """Boilerplate in ``distinct_pages``: columns host and h (hash of the line).

    A line repeats when at least ``max_docs`` pages of its host hold it,
    whatever the host's size, or ``min_docs`` of them and more than
    ``max_share`` of all, or ``min_usual_docs`` of them and more than half.  It
    is boilerplate unless such lines make up more than ``max_copied`` of the
    letters on the pages that hold it, on average: those pages are copies of
    one page with small changes.
    """
    lines = lines_of(pages)
    counts = lines.groupBy("host", "h").agg(F.count("*").alias("n_docs")).where(
        F.col("n_docs") >= min(max_docs, min_docs, min_usual_docs)
    )
    sizes = pages.groupBy(F.col("host").alias("_host")).agg(F.count("*").alias("_size"))
    share = F.col("n_docs") / F.col("_size")
    repeats = (F.col("n_docs") >= max_docs) | ((F.col("n_docs") >= min_docs) & (share > max_share)) | (
        (F.col("n_docs") >= min_usual_docs) & (share > 0.5)
    )
    repeated = sized(counts.join(sizes, F.col("host").eqNullSafe(F.col("_host"))).where(repeats).select(
        F.col("host").alias("_host"), F.col("h").alias("_h")
    ))
    held = lines.join(repeated, F.col("host").eqNullSafe(F.col("_host")) & (F.col("h") == F.col("_h"))).groupBy(
        "host", "page"
    ).agg(F.collect_list("h").alias("lines"), (F.sum("n") / F.first("letters")).alias("copied"))
    return held.select("host", "copied", F.explode("lines").alias("h")).groupBy("host", "h").agg(
        F.avg("copied").alias("copied")
    ).where(F.col("copied") <= max_copied).drop("copied")


def judge_documents(
    docs: DataFrame, *, host_col: str = "source", text_col: str = "text", min_words: int = 50,
    max_repeat_percent: int = 50, min_left: float = MIN_LEFT, max_host_lines: int = MAX_HOST_LINES,
    **limits: float,
) -> DataFrame:
    """Add the text counts, base_failed, kept and clean_text (frequent lines removed).

    ``base_failed`` holds for texts of fewer than ``min_words`` words or with
    more than ``max_repeat_percent`` per cent of words in repeated windows.
    Of the rest, a document is kept if lines below the limits hold at least
    ``min_left`` of its letters.  Null texts count as empty and fail; null
    hosts form one host; copies of a text on one host count as one document.
    Other columns stay as they are; those named like a result are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    pages = stored(distinct_pages(docs, host_col, text_col))  # read several times below
    boilerplate = stored(frequent_lines(pages, **limits))
    host, page, frequent = map(F.col, BESIDE)
    by_host = boilerplate.groupBy("host").agg(F.collect_list("h").alias("lines"))
    n_hosts, most = by_host.agg(F.count("*"), F.coalesce(F.max(F.size("lines")), F.lit(0))).first()
    same_host = F.col(host_col).eqNullSafe(host)
    marked = text_counts(docs, text_col).withColumn(MARKS, line_marks(text))
    if most <= max_host_lines and n_hosts * most <= BROADCAST_ROWS:
        found = F.broadcast(by_host.select("host", F.lit(None).alias("page"), "lines").toDF(*BESIDE))
        counted = marked.join(found, same_host, "left")
    else:  # too many lines to look for in every document: find the pages that hold them first
        found = sized(lines_of(pages).join(
            boilerplate.toDF("_host", "_h"), F.col("host").eqNullSafe(F.col("_host")) & (F.col("h") == F.col("_h"))
        ).groupBy("host", "page").agg(F.collect_list("h").alias("lines")).toDF(*BESIDE), items=BESIDE[2])
        counted = marked.join(found, same_host & (page_key(F.col(MARKS)) == page), "left")
    counted = counted.withColumn(BESIDE[2], F.array_intersect(F.col(MARKS)["h"], frequent))
    has_any = F.coalesce(F.size(frequent) > 0, F.lit(False))
    rare = F.filter(
        F.arrays_zip(F.split(text, "\n").alias("line"), F.col(MARKS)["h"].alias("h")),
        lambda pair: ~F.array_contains(frequent, pair["h"]),
    )
    clean = F.when(has_any, F.array_join(rare["line"], "\n")).otherwise(text)
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    judged = counted.withColumns({"clean_text": clean, "base_failed": base_failed})
    left = ~has_any | (F.length(F.translate("clean_text", SPACES, "")) >= min_left * F.col("word_chars"))
    return observed(judged.withColumn("kept", ~F.col("base_failed") & left).drop(MARKS, *BESIDE), "quality rules")
