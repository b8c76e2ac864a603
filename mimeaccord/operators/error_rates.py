"""How often each tool is wrong, estimated without knowing any file's true type.

Each file has one true type, and a tool names it unless it errs, in which case it names any
other type with equal chance. Expectation-maximisation finds the error rates, the types'
frequencies and each file's type together. It works on the distinct combinations of
verdicts, of which there are few however many files there are.

A type that no tool has named for a file is possible too. All those types differ only in their
frequency, so a combination keeps one number for them instead of a row for each.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mimeaccord.operators.context import sized_lookup
from mimeaccord.settings import DEFAULT_TOOLS
from mimeaccord.workspace import stored

# Estimation ends once no error rate changes by more than this.
PRECISION = 1e-9


def _product(factors: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a * b, factors)


def _weighted(combinations: DataFrame, shares: DataFrame, errors: dict[str, float], others: int) -> DataFrame:
    """``combinations`` with ``named`` (``type, weight`` of each type named) and ``rest`` (weight per frequency of any other).

    ``shares`` has each type's frequency, ``others`` is the number of types a wrong tool can choose from.
    """
    tools = list(errors)
    rows = combinations
    for tool in tools:
        rows = rows.join(shares.select(F.col("type").alias(tool), F.col("share").alias(f"_{tool}")), tool, "left")

    def likelihood(named: str | None) -> Column:
        """How likely the verdicts are if ``named`` has given the true type, or if no tool has."""
        factors = []
        for tool in tools:
            wrong = F.lit(errors[tool] / others)
            chance = wrong if named is None else F.when(F.col(tool) == F.col(named), F.lit(1 - errors[tool])).otherwise(wrong)
            factors.append(F.when(F.col(tool).isNull(), F.lit(1.0)).otherwise(chance))
        return _product(factors)

    # A type that two tools have named counts once.
    first = {t: reduce(lambda a, b: a & b, [~F.col(t).eqNullSafe(F.col(e)) for e in tools[:i]], F.col(t).isNotNull()) for i, t in enumerate(tools)}
    named = [F.when(first[t], F.struct(F.col(t).alias("type"), (F.col(f"_{t}") * likelihood(t)).alias("weight"), F.col(f"_{t}").alias("share"))) for t in tools]
    rows = rows.select(*tools, "n", F.array_compact(F.array(*named)).alias("named"), likelihood(None).alias("rest"))
    total = F.aggregate("named", F.lit(0.0), lambda s, x: s + x["weight"])
    unnamed = F.greatest(F.lit(0.0), 1 - F.aggregate("named", F.lit(0.0), lambda s, x: s + x["share"]))
    rows = rows.withColumn("_total", total + F.col("rest") * unnamed)
    scaled = F.transform("named", lambda x: F.struct(x["type"].alias("type"), (x["weight"] / F.col("_total")).alias("weight")))
    return rows.select(*tools, "n", scaled.alias("named"), (F.col("rest") / F.col("_total")).alias("rest"))


def _first_weights(combinations: DataFrame, tools: Sequence[str]) -> DataFrame:
    """Each named type weighted by the share of the verdicts that name it."""
    given = F.array_compact(F.array(*tools))
    named = F.transform(F.array_distinct(given), lambda t: F.struct(t.alias("type"), (F.size(F.filter(given, lambda x: x == t)) / F.size(given)).alias("weight")))
    return combinations.select(*tools, "n", named.alias("named"), F.lit(0.0).alias("rest"))


def _weight_of(tool: str) -> Column:
    """The weight of the type that ``tool`` has named."""
    return F.get(F.filter("named", lambda x: x["type"] == F.col(tool)), 0)["weight"]


def _sums(weighted: DataFrame, tools: Sequence[str], shares: DataFrame | None) -> DataFrame:
    """``entry, type, weight, rest, share``: what the next estimates are made of, in one pass.

    Entry -1 has a row for each type, with its frequency so far. Entry 0 and those after it have the files on which each of
    ``tools`` is wrong, and the last entry the weight per frequency of types that are not named.
    """

    def entry(number: int, weight: Column) -> Column:
        return F.struct(F.lit(number).alias("entry"), F.lit(None).cast("string").alias("type"), weight.alias("weight"), F.lit(0.0).alias("rest"))

    n = F.col("n")
    types = F.transform("named", lambda x: F.struct(F.lit(-1).alias("entry"), x["type"].alias("type"), (n * x["weight"]).alias("weight"), (n * F.col("rest")).alias("rest")))
    wrong = [entry(i, n * F.coalesce(1 - _weight_of(t), F.lit(0.0))) for i, t in enumerate(tools)]
    rows = weighted.select(F.explode(F.concat(types, F.array(*wrong, entry(len(tools), n * F.col("rest"))))).alias("_x")).select("_x.*")
    sums = rows.groupBy("entry", "type").agg(F.sum("weight").alias("weight"), F.sum("rest").alias("rest"))
    return sums.withColumn("share", F.lit(0.0)) if shares is None else sums.join(shares, "type", "left")


def latent_types(verdicts: DataFrame, tools: Sequence[str] = DEFAULT_TOOLS) -> tuple[DataFrame, DataFrame]:
    """``(rates, types)`` estimated from ``verdicts`` (a column per tool, null where it has no verdict).

    ``rates`` has ``tool, files, error_rate`` for every tool with a verdict. ``types`` has the
    most probable ``type`` of every distinct combination of verdicts and its ``probability``; of
    equally probable types the first in byte order counts.
    """
    spark = verdicts.sparkSession
    counted = verdicts.groupBy(*tools).agg(F.count(F.lit(1)).alias("n"))
    combinations = stored(counted.where(F.coalesce(*tools).isNotNull()), "verdict-combinations")
    names = combinations.select(F.explode(F.array_compact(F.array(*tools))).alias("type")).distinct()
    totals = combinations.agg(F.sum("n"), *[F.sum(F.when(F.col(t).isNotNull(), F.col("n"))) for t in tools]).first()
    files, judged = totals[0], {t: n for t, n in zip(tools, totals[1:]) if n}
    kinds = names.count()
    # A tool without any verdict says nothing, whatever its error rate.
    errors = dict.fromkeys(tools, 0.0)
    _, small = sized_lookup(names)
    weighted, shares = _first_weights(combinations, tools), None
    while kinds > 1:
        sums = stored(_sums(weighted, tools, shares), "type-weights")
        totals = {r["entry"]: r["weight"] for r in sums.where("entry >= 0").collect()}
        found = {t: totals[i] / judged[t] for i, t in enumerate(tools) if t in judged}
        changed, errors = max(abs(found[t] - errors[t]) for t in found), errors | found
        if shares is not None and changed <= PRECISION:
            break
        unnamed = F.coalesce("share", F.lit(0.0)) * (F.lit(totals[len(tools)]) - F.col("rest"))
        shares = sums.where("entry < 0").select("type", ((F.col("weight") + unnamed) / files).alias("share"))
        shares = F.broadcast(shares) if small else shares
        weighted = _weighted(combinations, shares, errors, kinds - 1)

    rates = spark.createDataFrame([(t, n, errors[t]) for t, n in judged.items()], "tool string, files long, error_rate double")
    # Of the types that no tool has named for a file, only the most frequent can be the best; at most one of these per tool is named.
    common = [] if shares is None else shares.orderBy(F.desc("share"), "type").limit(len(tools) + 1).collect()
    frequent = [F.struct(F.lit(r["type"]).alias("type"), (F.lit(r["share"]) * F.col("rest")).alias("weight")) for r in common]
    candidates = F.col("named")
    if frequent:
        others = F.filter(F.array(*frequent), lambda x: ~F.exists("named", lambda y: y["type"] == x["type"]))
        candidates = F.concat("named", others)
    best = F.array_min(F.transform(candidates, lambda x: F.struct((-x["weight"]).alias("weight"), x["type"].alias("type"))))
    types = weighted.select(*tools, best.alias("_best")).select(*tools, F.col("_best.type").alias("type"), (-F.col("_best.weight")).alias("probability"))
    return rates, types


def with_types(verdicts: DataFrame, types: DataFrame, tools: Sequence[str] = DEFAULT_TOOLS) -> DataFrame:
    """``path, type, probability`` for every row of ``verdicts``, by its combination's entry in ``types``."""
    table, _ = sized_lookup(types.select(*[F.col(t).alias(f"_{t}") for t in tools], "type", "probability"))
    same = reduce(lambda a, b: a & b, [F.col(t).eqNullSafe(F.col(f"_{t}")) for t in tools])
    return verdicts.join(table, same).select("path", "type", "probability")
