"""Quality rules, with lines that many documents of a host share taken out.

Menus, notices and other boilerplate repeat from page to page. Every line is normalised and
hashed, and the distinct documents of a host that hold it are counted. Lines above the limit
are removed, and a document of which too little is left is rejected. All steps are
built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mimeaccord.llm.common import without_copies, written
from mimeaccord.operators.context import sized_lookup

WHITE = " \\t\\n\\x0B\\f\\r"
SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# A line is boilerplate from this many distinct documents of a host on, however large the host is.
LINE_DOCS = 20
# A document needs this share of its characters outside boilerplate.
LEFT_SHARE = 0.3
# Parts that a very common line is dealt into when the boilerplate is too large to broadcast.
SALTS = 32


def words(text: Column) -> Column:
    """The words of ``text``: runs of characters other than ASCII white space."""
    return F.filter(F.split(text, f"[{WHITE}]+"), lambda w: w != "")


def windows(hashes: Column, size: int = WINDOW_WORDS) -> Column:
    """A hash of every ``size`` words in a row, given the words' hashes; null if there are not two."""
    last = F.size(hashes) - size + 1
    window = F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(*[F.element_at(hashes, (i + k).cast("int")) for k in range(size)]))
    return F.when(last > 1, window)


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id, host, text`` with ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``.

    A null text has zeros. ``n_repeat_words`` counts each word once that stands in a window
    of :data:`WINDOW_WORDS` words found twice or more in the text. Only texts with such a
    window are looked at closely: their windows are sorted so that equal ones meet.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    base = docs.select("doc_id", F.col("host"), text.alias("text"))
    split = base.withColumn("_hashes", F.transform(words(F.col("text")), lambda w: F.xxhash64(w)))
    windowed = split.withColumn("_windows", windows(F.col("_hashes")))
    once = F.size("_windows") == F.size(F.array_distinct("_windows"))
    # Sorted by hash, then position: equal windows are neighbours.
    placed = F.expr("array_sort(transform(_windows, (h, i) -> struct(h, i)))")
    repeated = windowed.withColumn("_sorted", F.when(~once, placed))
    same_before = F.expr("zip_with(_sorted, concat(array(null), slice(_sorted, 1, size(_sorted) - 1)), (x, y) -> x.h <=> y.h)")
    marked = repeated.withColumn("_same", same_before)
    hit = "filter(transform(zip_with(_sorted, _same, (x, s) -> struct(x.i AS i, s AS s)), (p, k) -> IF(p.s OR coalesce(get(_same, k + 1), false), p.i, -1)), i -> i >= 0)"
    starts = marked.withColumn("_starts", F.array_sort(F.expr(hit)))
    covered = F.expr(f"aggregate(zip_with(_starts, slice(_starts, 2, size(_starts)), (i, j) -> least({WINDOW_WORDS}, coalesce(j - i, {WINDOW_WORDS}))), 0L, (n, x) -> n + x)")
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(f"[^{WHITE}]"))
    return starts.select(
        "doc_id",
        "host",
        "text",
        F.size("_hashes").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", f"[{WHITE}]+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", SYMBOLS.replace("[", "[^") + "+", "")).cast("long").alias("n_symbols"),
        F.when(F.instr("text", "\n") > 0, F.size(lines) - F.size(F.array_distinct(lines))).otherwise(0).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def normal_lines(text: Column) -> Column:
    """The lines of ``text`` without case, digits and repeated spacing."""
    return F.transform(F.split(F.regexp_replace(F.lower(text), "[0-9 \\t\\x0B\\f\\r]+", " "), "\n"), F.trim)


def line_hashes(text: Column) -> Column:
    """A hash of every line of ``text`` that is not empty once normalised."""
    return F.transform(F.filter(normal_lines(text), lambda x: x != ""), lambda x: F.xxhash64(x))


def common_lines(docs: DataFrame, least_docs: int = LINE_DOCS, ids_repeat: bool = True) -> DataFrame:
    """``host, line`` of lines in at least that many distinct documents of a host.

    Rows of one ``doc_id`` are one document; those without an id are told apart by their text.
    ``ids_repeat=False`` says that every row is a document of its own, which is cheaper to count.
    """
    doc = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("doc")
    lines = docs.select(doc, "host", F.explode(F.array_distinct(line_hashes(F.col("text")))).alias("line"))
    count = F.count_distinct("doc") if ids_repeat else F.count(F.lit(1))
    return lines.groupBy("host", "line").agg(count.alias("docs")).where(F.col("docs") >= least_docs).select("host", "line")


def removed_chars(docs: DataFrame, common: DataFrame) -> DataFrame:
    """``doc_id, host, text_hash, removed_chars``: characters of words in common lines, for rows of ``docs`` that have any."""
    solid = F.split(F.regexp_replace("text", "[ \\t\\x0B\\f\\r]+", ""), "\n")
    measured = F.zip_with(normal_lines(F.col("text")), solid, lambda x, s: F.struct(F.xxhash64(x).alias("line"), F.length(s).alias("chars")))
    row = ["doc_id", "host", "text_hash"]
    hashed = docs.withColumn("text_hash", F.xxhash64("text"))
    lines = hashed.select(*row, F.explode(measured).alias("_l")).select(*row, "_l.*").where("chars > 0")
    table, small = sized_lookup(written(common.select(F.col("host").alias("_host"), F.col("line").alias("_line")), "common-lines"))
    same = F.col("host").eqNullSafe(F.col("_host")) & (F.col("line") == F.col("_line"))
    if not small:
        # A line may stand in a third of all documents, so each is dealt to several tasks.
        lines = lines.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(SALTS)))
        table = table.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))).alias("_part"))
        same = same & (F.col("_salt") == F.col("_part"))
    return lines.join(table, same, "left_semi").groupBy(*row).agg(F.sum("chars").alias("removed_chars"))


def without_common_lines(text: Column, lines: Column) -> Column:
    """``text`` without the lines whose hashes are in ``lines``."""
    kept = F.filter(F.split(text, "\n"), lambda x: ~F.coalesce(F.arrays_overlap(line_hashes(x), lines), F.lit(False)))
    return F.array_join(kept, "\n")


def judged(docs: DataFrame, host: str = "source", least_docs: int = LINE_DOCS, left_share: float = LEFT_SHARE) -> DataFrame:
    """Per row of ``docs``: its counts, ``base_failed``, ``removed_chars`` and ``kept``.

    ``base_failed`` marks texts of under :data:`MIN_WORDS` words or with over
    :data:`MAX_REPEATED_PERCENT` percent of them in repeated windows. ``kept`` is false for those,
    and where common lines leave less than ``left_share`` of the characters. A null host is a
    host of its own; a null or empty text fails. Repeated rows change nothing: each copy gets
    the verdict that the row would have alone.
    """
    rows = docs.select("doc_id", F.col(host).cast("string").alias("host"), F.col("text").cast("string").alias("text"))
    once, ids_repeat = without_copies(rows)
    removed = removed_chars(once, common_lines(once, least_docs, ids_repeat))
    removed = removed.select(F.col("doc_id").alias("_id"), F.col("host").alias("_host"), F.col("text_hash").alias("_hash"), "removed_chars")
    counts = text_counts(rows).withColumn("_text", F.xxhash64("text")).drop("text")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("host").eqNullSafe(F.col("_host")) & (F.col("_text") == F.col("_hash"))
    joined = counts.join(removed, same, "left")
    gone = F.coalesce("removed_chars", F.lit(0)).cast("long")
    kept = ~failed & (gone <= (1 - left_share) * F.col("word_chars"))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return joined.select(*columns, failed.alias("base_failed"), kept.alias("kept"), gone.alias("removed_chars"))
