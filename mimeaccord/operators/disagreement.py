"""Where disagreement piles up, and what goes with it.

A disputed file has verdicts from two tools or more, and no two of them are equal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mimeaccord.operators.agreement import agreeing_pairs
from mimeaccord.operators.context import sized_lookup
from mimeaccord.operators.profiles import file_extension
from mimeaccord.settings import DEFAULT_TOOLS
from mimeaccord.workspace import stored

# Share of all disputed files from which a folder or a set of traits is worth reporting.
LEAST_SHARE = 0.01


def judged_files(verdicts: DataFrame, tools: Sequence[str] = DEFAULT_TOOLS) -> DataFrame:
    """``verdicts`` of two tools or more, with ``disputed``: whether no two of them are equal."""
    answered = sum((F.col(t).isNotNull().cast("int") for t in tools), F.lit(0))
    return verdicts.where(answered >= 2).withColumn("disputed", F.size(agreeing_pairs(tools)) == 0)


def _folders(path: str) -> Column:
    """All beginnings of ``path`` that end in a slash."""
    names = F.split(path, "/")
    return F.transform(F.sequence(F.lit(1), F.size(names) - 1), lambda n: F.concat(F.array_join(F.slice(names, 1, n), "/"), F.lit("/")))


def folder_hotspots(verdicts: DataFrame, tools: Sequence[str] = DEFAULT_TOOLS, least_share: float = LEAST_SHARE) -> DataFrame:
    """``folder, own_disputed, disputed, judged``: the deepest folders with ``least_share`` of all disputed files.

    A folder is reported if that many lie in it outside reported folders below it (``own_disputed``).
    ``disputed`` and ``judged`` count all files in it. Folders of one depth share no file, so at most
    ``1 / least_share`` of each depth have enough disputed files; only these reach Spark's driver.
    """
    spark = verdicts.sparkSession
    judged = stored(judged_files(verdicts, tools).select("path", "disputed"), "judged-files")
    disputed = judged.where("disputed")
    least = least_share * disputed.count()
    inside = disputed.where(F.instr("path", "/") > 0).select(F.explode(_folders("path")).alias("folder"))
    large = inside.groupBy("folder").agg(F.count(F.lit(1)).alias("disputed")).where(F.col("disputed") >= least).collect()

    found: dict[str, tuple[int, int]] = {}
    reported_below: dict[str, int] = {}
    for row in sorted(large, key=lambda r: -len(r["folder"])):
        folder, below = row["folder"], reported_below.get(row["folder"], 0)
        own = row["disputed"] - below
        if own >= least:
            found[folder], below = (own, row["disputed"]), row["disputed"]
        if "/" in folder[:-1]:
            parent = folder[: folder.rindex("/", 0, -1) + 1]
            reported_below[parent] = reported_below.get(parent, 0) + below
    if not found:
        return spark.createDataFrame([], "folder string, own_disputed long, disputed long, judged long")
    names = F.array(*[F.lit(f) for f in found])
    counts = judged.select(F.explode(F.filter(names, lambda f: F.startswith(F.col("path"), f))).alias("folder")).groupBy("folder").agg(F.count(F.lit(1)).alias("judged"))
    rows = spark.createDataFrame([(f, *n) for f, n in found.items()], "folder string, own_disputed long, disputed long")
    return rows.join(counts, "folder").select("folder", "own_disputed", "disputed", "judged")


def _subsets(traits: Column, smallest: int = 0, whole: bool = True) -> Column:
    """The subsets of an array of a few entries, from ``smallest`` members on, with or without the whole."""
    last = F.pow(F.lit(2), F.size(traits)).cast("int") - (1 if whole else 2)
    chosen = F.transform(F.sequence(F.lit(0), last), lambda mask: F.filter(traits, lambda _, i: F.getbit(mask, i) == 1))
    return F.filter(chosen, lambda x: F.size(x) >= smallest)


def disagreement_rules(files: DataFrame, tools: Sequence[str] = DEFAULT_TOOLS, least_share: float = LEAST_SHARE) -> DataFrame:
    """``traits, files, disputed, share, lift``: sets of traits that go with disputed files.

    ``files`` has a verdict per tool, ``path, collection`` and ``container_format``. A set is reported if it holds
    ``least_share`` of all disputed files, and more of its files are disputed than of any set with fewer of its
    traits. A trait too rare to be in such a set is left out before any sets are formed, so
    there are at most ``1 / least_share`` different traits of a kind.
    """
    judged = judged_files(files, tools)
    kinds = {t: F.col(t) for t in tools} | {"collection": F.col("collection"), "format": F.col("container_format"), "extension": file_extension("path")}
    traits = F.array_compact(F.array(*[F.concat(F.lit(f"{kind}="), value) for kind, value in kinds.items()]))
    combined = judged.groupBy(F.array_sort(traits).alias("traits")).agg(F.count(F.lit(1)).alias("files"), F.count_if("disputed").alias("disputed"))
    combined = stored(combined, "trait-combinations")
    total = combined.agg(F.sum("files").alias("files"), F.sum("disputed").alias("disputed")).first()
    if not total["disputed"]:
        return files.sparkSession.createDataFrame([], "traits array<string>, files long, disputed long, share double, lift double")
    least, overall = least_share * total["disputed"], total["disputed"] / total["files"]

    single = combined.select(F.explode("traits").alias("trait"), "disputed").groupBy("trait").agg(F.sum("disputed").alias("n"))
    frequent = [r["trait"] for r in single.where(F.col("n") >= least).collect()]
    known = F.array(*[F.lit(t) for t in frequent]) if frequent else F.array().cast("array<string>")
    reduced = combined.groupBy(F.array_intersect("traits", known).alias("traits")).agg(F.sum("files").alias("files"), F.sum("disputed").alias("disputed"))
    sets = reduced.select(F.explode(_subsets(F.col("traits"), 1)).alias("traits"), "files", "disputed")
    counts = sets.groupBy("traits").agg(F.sum("files").alias("files"), F.sum("disputed").alias("disputed")).where(F.col("disputed") >= least)
    counts = stored(counts.withColumn("share", F.col("disputed") / F.col("files")), "trait-sets")

    # All sets within a frequent one are frequent, so their shares are known.
    within = counts.select("traits", F.explode(_subsets(F.col("traits"), 1, whole=False)).alias("smaller"))
    shares, _ = sized_lookup(counts.select(F.col("traits").alias("smaller"), F.col("share").alias("_share")))
    highest = within.join(shares, "smaller").groupBy("traits").agg(F.max("_share").alias("_highest"))
    found = counts.join(highest, "traits", "left").where(F.col("share") > F.greatest(F.lit(overall), F.coalesce("_highest", F.lit(0.0))))
    return found.select("traits", "files", "disputed", "share", (F.col("share") / overall).alias("lift"))
