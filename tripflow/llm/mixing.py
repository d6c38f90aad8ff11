"""Mixing sources to target weights with balanced (cube-method) sampling.

A source's target over its size is the number of times its documents are taken: the
whole part of it always, the rest with a probability. The cube method rounds these
probabilities to 0 and 1 such that the words and documents taken stay at their
expected totals: a flight moves the probabilities of three documents at a time along
the one direction that changes neither total, until one of them is whole.

Flights run over parts of a source side by side. Each leaves at most two documents
undecided, which meet in the next round's parts; a source's last part lands its own.
"""

from __future__ import annotations

from itertools import product

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.storage import stored

#: Documents that one flight takes.
PART = 5_000
#: Closer than this to 0 or 1 a probability is whole.
EXACT = 1e-9


def targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """`sizes` (source, source_size; one row each) with `target`.

    Sources take `weights` in turn, by code point, null last. Targets add up to `share`
    times all sizes, in proportion to the weights, but none exceeds `most` times its
    source's size; what is cut off goes to the others by weight, again and again.
    That is min(cap, level * weight) for one level, found on the sources in the order in
    which they reach their caps. The table has one row a source, so one task suits it.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights)))).cast("double")
    listed = sizes.withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    every = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((share * F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    return (listed.withColumn("level", level).withColumn("level", F.first(fits, ignorenulls=True).over(every))
            .select("source", "source_size",
                    F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target")))


def flight(chance: list[float], size: list[int]) -> list[float]:
    """The chances after a flight: all but at most two are 0 or 1; both totals are kept."""
    chance = list(chance)
    held: list[int] = []
    for new in range(len(chance)):
        if not EXACT < chance[new] < 1 - EXACT:
            chance[new] = float(round(chance[new]))
            continue
        held.append(new)
        if len(held) < 3:
            continue
        i, j, k = held
        # orthogonal to (1, 1, 1) and to the sizes
        step = (size[k] - size[j], size[i] - size[k], size[j] - size[i])
        if not any(step):
            step = (1, -1, 0)
        far = min((1 - chance[x]) / s if s > 0 else -chance[x] / s for x, s in zip(held, step) if s)
        for x, s in zip(held, step):
            chance[x] += far * s
            if not EXACT < chance[x] < 1 - EXACT:
                chance[x] = float(round(chance[x]))
        held = [x for x in held if 0 < chance[x] < 1]
    return chance


def landing(chance: list[float], size: list[int]) -> list[float]:
    """Rounds the few chances that are left so that the words taken come nearest to their total."""
    left = [i for i, p in enumerate(chance) if 0 < p < 1]
    goal, chance = sum(chance[i] * size[i] for i in left), list(chance)
    best = min(product((0.0, 1.0), repeat=len(left)),
               key=lambda take: abs(sum(t * size[i] for t, i in zip(take, left)) - goal))
    for i, t in zip(left, best):
        chance[i] = t
    return chance


def sample(units: DataFrame, part: int = PART) -> DataFrame:
    """`units` (id, source, size, chance) with `chance` rounded to 0 or 1 by the cube method.

    Within each source the sizes and the number of the units that end at 1 stay at their
    expected totals, but for the last two units. The same rows always give the same result.
    """
    done, open_units = None, units
    order = F.xxhash64("id", "size")
    while True:
        counts = open_units.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / part).cast("int").alias("parts"))
        last = (counts.agg(F.max("parts")).first()[0] or 0) <= 1

        def fly(batch: pd.DataFrame) -> pd.DataFrame:
            batch = batch.sort_values(["order", "id", "size", "chance"], kind="stable")
            moved = flight(batch["chance"].tolist(), batch["size"].tolist())
            if batch["parts"].iloc[0] == 1:
                moved = landing(moved, batch["size"].tolist())
            return batch[["id", "source", "size"]].assign(chance=moved)

        same = open_units["source"].eqNullSafe(counts["source"])
        flown = stored(open_units.join(counts, same).select(open_units["*"], "parts", order.alias("order"))
                       .groupBy("source", F.pmod(F.col("order"), F.col("parts")))
                       .applyInPandas(fly, units.select("id", "source", "size", "chance").schema), "mix")
        whole = flown.where("chance in (0, 1)")
        done = whole if done is None else done.unionByName(whole)
        if last:
            return done
        open_units = flown.where("chance not in (0, 1)")


def mix(documents: DataFrame, size: Column, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
        most: float = 2.0, doc_id: str = "doc_id", source: str = "source") -> DataFrame:
    """(doc_id, size, source, source_size, target, copies) for every row of `documents`.

    `size` is a text's length in words. `copies` is how often the mix takes the document,
    at most `most` rounded up. A source without words has target 0 and is not taken. Rows
    with a null source form one; repeated rows and ids are documents of their own.
    """
    units = stored(documents.select(F.col(doc_id).alias("id"), F.col(source).alias("source"),
                                    size.cast("long").alias("size")), "sizes")
    aims = stored(targets(units.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
                  .withColumnRenamed("source", "_source"), "targets")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    aims = aims.withColumn("ratio", ratio).withColumn("always", F.floor("ratio").cast("int"))
    of_source = F.col("source").eqNullSafe(F.col("_source"))
    chances = units.join(aims, of_source).select("id", "source", "size", (F.col("ratio") - F.col("always")).alias("chance"))
    return sample(chances).join(aims, of_source).select(
        F.col("id").alias("doc_id"), "size", "source", "source_size", "target",
        (F.col("always") + F.col("chance").cast("int")).alias("copies"))
