"""Archives that share most of their content.

Two sets with a similarity above one half share more than half the entries of each. So whatever order all
entries are put in, the first half of one set and the first half of the other have an entry in
common. With the rarest entries first, only archives that share a rare content are compared, and contents
that stand in very many archives, such as the empty file, bring no pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mimeaccord.workspace import stored

LEAST_SIMILARITY = 0.5


def similar_sets(entries: DataFrame, owner: str, entry: str) -> DataFrame:
    """``a, b, size_a, size_b, shared, similarity`` for every two owners with a similarity above one half.

    ``entries`` has a row per ``owner`` and distinct ``entry``. Similarity is the share of the entries of both that both
    have. Every such pair is found once, with ``a < b``.
    """
    rows = entries.select(F.col(owner).alias("owner"), F.col(entry).alias("entry")).distinct()
    rows = stored(rows, "set-entries")
    owners = rows.groupBy("entry").agg(F.count(F.lit(1)).alias("owners"))
    sizes = rows.groupBy("owner").agg(F.count(F.lit(1)).alias("size"))
    ranked = stored(rows.join(owners, "entry"), "ranked-entries")

    # How common the last entry of an owner's first half is; counted per number of owners, so no owner's entries come together.
    steps = ranked.groupBy("owner", "owners").agg(F.count(F.lit(1)).alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("owner").orderBy("owners"))
    size = F.sum("n").over(Window.partitionBy("owner"))
    half = steps.select("owner", "owners", so_far.alias("_so_far"), size.alias("size")).where(F.col("_so_far") >= F.ceil(F.col("size") / 2))
    limits = half.groupBy("owner", "size").agg(F.min("owners").alias("_limit"))
    first = ranked.join(limits, "owner").where((F.col("owners") > 1) & (F.col("owners") <= F.col("_limit"))).select("owner", "size", "entry")

    left = first.select(F.col("owner").alias("a"), F.col("size").alias("size_a"), "entry")
    right = first.select(F.col("owner").alias("b"), F.col("size").alias("size_b"), "entry")
    # A set of twice the size cannot be similar enough.
    near = (F.col("a") < F.col("b")) & (F.col("size_a") < 2 * F.col("size_b")) & (F.col("size_b") < 2 * F.col("size_a"))
    pairs = stored(left.join(right, "entry").where(near).select("a", "b").distinct(), "similar-candidates")

    common = ranked.where("owners > 1").select("owner", "entry")
    of_a = pairs.join(common.select(F.col("owner").alias("a"), "entry"), "a")
    both = of_a.join(common.select(F.col("owner").alias("b"), "entry"), ["b", "entry"]).groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))
    known = both.join(sizes.select(F.col("owner").alias("a"), F.col("size").alias("size_a")), "a").join(sizes.select(F.col("owner").alias("b"), F.col("size").alias("size_b")), "b")
    similarity = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    found = known.withColumn("similarity", similarity).where(F.col("similarity") > LEAST_SIMILARITY)
    return found.select("a", "b", "size_a", "size_b", "shared", "similarity")
