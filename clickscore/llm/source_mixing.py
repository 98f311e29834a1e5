"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the expected number of its copies in the mix. Of
all rates that give each source its target of words, those with the least
relative entropy to "each document once" are exponentially tilted by size:
exp(tilt * size), up to the most copies allowed, with one tilt for each source's
constraint. So sources that give more than they have repeat long documents first,
and those that give less leave them out first. The tilts are the minimum of the
convex dual, found by Newton steps that sum over all documents in Spark. Rates are
then rounded to whole copies so that each source meets its target to within half of
a short document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscore.llm.text import small, word_count
from clickscore.session import materialize, stored

#: The most steps, and how near to its target (as a share of it) a source's sum must come.
NEWTON_STEPS, TOLERANCE = 60, 1e-6
#: Bits of a document's draw that one step of the rounding looks at, and the steps.
DIGIT_BITS, DIGITS = 12, 3


def source_targets(sizes: DataFrame, cycle: tuple[int, ...], most: int) -> DataFrame:
    """``sizes`` (source, source_size, more) with ``target``.

    Sources by code point, null last, have the weights ``cycle``, repeated, and
    share the sum of all sizes. A target stops at ``most`` times its source's
    size; what is above goes to the others by weight. This is a common level
    per weight, found in order of where sources stop.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int"))
    weighted = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(most)))
    order = Window.orderBy(F.col("most") / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    stopped = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(everything) - stopped) / rest
    return (weighted.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select(*sizes.columns, F.least("most", F.col("level") * F.col("weight")).alias("target")))


def _tilts(groups: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """source, tilt: the multipliers with which the rates of ``groups`` (source, size, n) give each target.

    Every step sums words and slopes over all documents. What a source gives grows with its tilt,
    so the steps also narrow an interval; a step that would leave it goes to its middle.
    """
    everything = F.col("target") >= F.col("source_size") * F.lit(most * (1 - 1e-9))
    bound = F.log(F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))) * F.col("mean") / F.col("least")
    bound = F.when(everything, F.log(F.lit(float(most))) * F.col("mean") / F.col("least") * (1 + 1e-9)).otherwise(bound)
    state = targets.where("target > 0").select(
        F.col("source").alias("_of"), "target", "mean", F.when(everything, bound).otherwise(0.0).alias("tilt"),
        F.least(bound, F.lit(0.0)).alias("low"), F.greatest(bound, F.lit(0.0)).alias("high"))
    state = materialize(state)
    for _ in range(NEWTON_STEPS):
        rate = _rate(most)
        words = F.col("size") * F.col("n") * rate
        sums = (groups.join(small(state), F.col("source").eqNullSafe(F.col("_of")))
                .groupBy("_of", "target", "mean", "tilt", "low", "high")
                .agg(F.sum(words).alias("given"), F.sum(F.when(rate < most, words * F.col("size") / F.col("mean"))).alias("slope")))
        off = F.col("given") - F.col("target")
        low, high = F.when(off < 0, F.col("tilt")).otherwise(F.col("low")), F.when(off >= 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - F.try_divide(off, F.col("slope"))
        met = F.abs(off) <= TOLERANCE * F.col("target")
        tilt = F.when(met, F.col("tilt")).when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        state = materialize(sums.select("_of", "target", "mean", tilt.alias("tilt"), low.alias("low"), high.alias("high"), met.alias("met")))
        if state.where("not met").isEmpty():
            break
        state = state.drop("met")
    return state.select("_of", "tilt")


def _rate(most: int) -> Column:
    """The expected copies of a document, from its size and its source's tilt and mean."""
    return F.least(F.exp(F.col("tilt") * F.col("size") / F.col("mean")), F.lit(float(most)))


def _rounded(most: int) -> tuple[Column, Column, Column]:
    """Whole copies of a document, the part of a copy above them, and its place in the queue for one more copy."""
    base = F.floor(_rate(most) + 1e-9)
    part = F.greatest(_rate(most) - base, F.lit(0.0))
    steps = 1 << DIGIT_BITS * DIGITS
    return base, part, F.shiftright(F.col("draw") + F.floor((1 - part) * (steps - 1)), 1)


def _cuts(queue: DataFrame, goals: DataFrame) -> DataFrame:
    """source, cut, last, missing from ``goals`` (source, goal): documents of ``queue`` (source, size,
    place) before the cut get one more copy, and those at it where ``last`` is true. missing is the
    goal less what these copies give.

    The cut is found digit by digit, from the sums of sizes for each digit.
    """
    cuts = goals.select("source", F.lit(0).cast("long").alias("cut"), F.col("goal").alias("left"))
    for step in range(DIGITS):
        digits = F.shiftright("place", DIGIT_BITS * (DIGITS - 1 - step))
        known = materialize(cuts.select(F.col("source").alias("_source"), "cut", "left"))
        inside = (queue.join(small(known), F.col("source").eqNullSafe(F.col("_source")))
                  .where(F.shiftright(digits, DIGIT_BITS) == F.col("cut"))
                  .groupBy("source", "left", digits.alias("digit")).agg(F.sum("size").alias("sum")))
        before = F.sum("sum").over(Window.partitionBy("source").orderBy("digit")) - F.col("sum")
        # the last digit whose documents begin before the goal, or else the first
        cuts = (inside.withColumn("left", F.col("left") - before).withColumn("begins", F.col("left") >= 0)
                .groupBy("source").agg(F.max(F.struct(
                    "begins", F.when(F.col("begins"), F.col("digit")).otherwise(-F.col("digit")).alias("rank"),
                    "digit", "left", "sum")).alias("_"))
                .select("source", F.col("_.digit").alias("cut"), "_.left", "_.sum"))
    last = 2 * F.col("left") >= F.col("sum")
    return materialize(cuts.select("source", "cut", last.alias("last"),
                                   (F.col("left") - F.when(last, F.col("sum")).otherwise(0)).alias("missing")))


def mix_sources(docs: DataFrame, cycle: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """``docs`` (doc_id, source, text, more) with size, source_size, target, copies and taken.

    size is the number of words, target what the document's source should give
    to the mix, copies how often the document is in it (0 to ``most``), taken
    copies times size; input columns of these names are replaced. Null and empty
    texts have no words and are never repeated. Rows repeated whole have the same
    number of copies. Runs agree.
    """
    rest = docs.drop("size", "source_size", "target", "copies", "taken")
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - DIGIT_BITS * DIGITS)
    counted = rest.withColumn("size", word_count(F.col("text")))
    sized = stored(counted.select("source", "size", draw.alias("draw")), "mix_sources")
    there = F.when(F.col("size") > 0, F.col("size"))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg(there).alias("mean"), F.min(there).alias("least"))
    targets = materialize(source_targets(sizes, cycle, most))
    groups = materialize(sized.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")))
    tilts = _tilts(groups, targets, most)
    plan = materialize(targets.join(tilts, F.col("source").eqNullSafe(F.col("_of")), "left")
                       .select(F.col("source").alias("_source"), "source_size", "target", "mean", "tilt"))
    base, part, place = _rounded(most)
    queue = stored(sized.where("size > 0").join(small(plan), F.col("source").eqNullSafe(F.col("_source")))
                   .select("source", "size", (F.col("size") > F.col("mean")).alias("long"), base.alias("base"), part.alias("part"),
                           place.alias("place")).where(F.col("base") < most), "mix_sources")
    goals = materialize(queue.groupBy("source", "long").agg(F.sum(F.col("size") * F.col("part")).alias("goal")))
    long = _cuts(queue.where("long"), goals.where("long").select("source", "goal"))
    # the shorter documents make up for what the longer ones are off
    missing = long.select(F.col("source").alias("_source"), "missing")
    short = _cuts(queue.where("not long"), goals.where("not long").join(missing, F.col("source").eqNullSafe(F.col("_source")), "left")
                  .select("source", (F.col("goal") + F.coalesce("missing", F.lit(0.0))).alias("goal")))
    for name, cuts in (("long", long), ("short", short)):
        cuts = cuts.select(F.col("source").alias("_of"), F.struct("cut", "last").alias(name))
        plan = plan.join(cuts, F.col("_source").eqNullSafe(F.col("_of")), "left").drop("_of")
    plan = materialize(plan)
    own = F.when(F.col("size") > F.col("mean"), F.col("long")).otherwise(F.col("short"))
    extra = (place < own["cut"]) | ((place == own["cut"]) & own["last"])
    copies = (F.when(F.col("size") == 0, 1).when(base < most, base + F.coalesce(extra.cast("long"), F.lit(0)))
              .otherwise(most).cast("long"))
    # the documents' columns travel in a struct, as their names may be those used here
    packed = counted.select(F.struct(*rest.columns).alias("_doc"), "size", draw.alias("draw"))
    return (packed.join(small(plan), F.col("_doc.source").eqNullSafe(F.col("_source")))
            .select("_doc.*", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")))
