"""Mix sources to target weights by Pareto order sampling, in built-in functions only.

A source whose target exceeds its size is taken whole as often as it fits; this
leaves a share between 0 and 1 to sample.  A document's chance to be in the sample
is in proportion to its size.  Documents are ranked by random odds divided by these
inclusion odds, and the first of each source are taken until the share is reached.
Ranks come from a hash of the document, so reruns agree.

No step orders a whole source in one task: sizes are added up per slice of the
rank range, the slice where the target falls is found, and only that slice is
cut into finer ones and ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linepulse.llm.tables import keep

WORD = r"[^\x20\x09-\x0D]+"
#: Slices of the rank range at each of the two levels.
SLICES = 4096
#: Documents too large to be left out keep different ranks.
MOST_CERTAIN = 1 - 1e-9


def source_targets(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_copies: int = 3) -> DataFrame:
    """Add each source's ``target``: its share by weight, at most ``most_copies`` times its size.

    ``sources`` has one row per source with ``source`` and ``source_size``.  Weights
    repeat over the sources in code-point order, null last.  What full sources leave
    is shared again by weight: with sources in order of size per weight, the full
    ones are those that cannot hold their part of what the ones before have left.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn + 1).cast("int"))
    most = most_copies * F.col("source_size")
    weighted = sources.withColumn("weight", weight).withColumn("most", most.cast("double"))
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("weight").over(rest))
    ranked = weighted.withColumn("level", level).withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
    share = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return ranked.select("source", "source_size", F.when(F.col("full"), F.col("most"))
                         .otherwise(share * F.col("weight")).alias("target"))


def _uniform(*columns: str, seed: int) -> Column:
    """A number in (0, 1) from a hash of the columns."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) + F.lit(0.5)) / F.lit(2.0**52)


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_copies: int = 3,
                seed: int = 1) -> DataFrame:
    """How often each document enters a mix whose sources have the given weights.

    Returns ``doc_id, source, size`` (words), ``source_size, target, copies`` and
    ``taken`` (``size * copies``).  Copies of a source's documents differ by at most one,
    and never exceed ``most_copies``.  Sampling stops before the target is passed; then
    the one document left whose size best fits the gap is added if it brings the
    source nearer to its target.

    Null texts have size 0, and documents of size 0 are taken as their source's
    whole copies.  A null source is a source.  Rows equal in id, source and size are
    numbered, and each is drawn by itself.  An empty table gives no rows.
    """
    counted = documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sizes = keep(counted.groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows"))
                 .select("doc_id", "source", "size", F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("number"))
                 .withColumn("u", _uniform("doc_id", "size", "number", seed=seed)).drop("number"), "mix-sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    squares = sizes.groupBy("source").agg(F.sum(F.col("size").cast("double") * F.col("size")).alias("squares"))
    factor = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    shares = source_targets(sources, weights, most_copies)
    targets = keep(
        shares.join(squares, shares.source.eqNullSafe(squares.source)).drop(squares.source)
        .withColumn("whole", F.least(F.floor(factor + 1e-12), F.lit(most_copies)).cast("long"))
        .withColumn("part", F.floor(F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))),
        "mix-targets")

    chance = F.when(F.col("squares") > 0, F.least(F.col("part") * F.col("size") / F.col("squares"), F.lit(MOST_CERTAIN)))
    odds = (F.col("u") / (1 - F.col("u"))) * (1 - F.col("inclusion")) / F.col("inclusion")
    position = F.when(F.col("inclusion") > 0, odds / (1 + odds)) * SLICES
    ranked = (sizes.join(targets, sizes.source.eqNullSafe(targets.source)).drop(targets.source)
              .withColumn("inclusion", F.coalesce(chance, F.lit(0.0))).withColumn("position", position).withColumn("slice", F.floor("position"))
              .withColumn("fine", F.floor((F.col("position") - F.col("slice")) * SLICES)))

    def cut(rows: DataFrame, level: str, room: str) -> DataFrame:
        """Per source, the slice where the running size passes ``room``, and the room left there."""
        added = rows.groupBy("source", level, F.col(room).alias("room")).agg(F.sum("size").alias("held"))
        running = F.sum("held").over(Window.partitionBy("source").orderBy(level))
        passed = added.withColumn("upto", running).where(F.col("upto") > F.col("room"))
        return passed.groupBy("source").agg(
            F.min_by(F.struct(F.col(level).alias(f"cut_{level}"), (F.col("room") - F.col("upto") + F.col("held"))
                              .alias(f"{level}_room")), level).alias("at")).select("source", "at.*")

    def within(rows: DataFrame, cuts: DataFrame) -> DataFrame:
        return rows.join(cuts, rows.source.eqNullSafe(cuts.source), "left").drop(cuts.source)

    sampled = ranked.where("inclusion > 0")
    coarse = keep(cut(sampled, "slice", "part"), "mix-slices")
    ranked = within(ranked, coarse)
    fine = keep(cut(ranked.where("slice = cut_slice"), "fine", "slice_room"), "mix-fine-slices")
    ranked = within(ranked, fine)

    stops = keep(cut(ranked.where("slice = cut_slice AND fine = cut_fine"), "position", "fine_room"), "mix-stops")
    ranked = within(ranked, stops).withColumn(
        "drawn", (F.col("inclusion") > 0) & (F.col("cut_position").isNull() | (F.col("position") < F.col("cut_position"))))

    gap = F.col("position_room")
    miss = F.abs(F.col("size") - gap)
    filler = (ranked.where(~F.col("drawn") & (F.col("size") > 0) & (miss < gap))
              .groupBy("source").agg(F.min(F.struct(miss.alias("miss"), "position", "doc_id")).alias("at"))
              .select("source", F.col("at.position").alias("fill_position"), F.col("at.doc_id").alias("fill_id")))
    fillers = keep(filler, "mix-fillers")
    ranked = within(ranked, fillers)
    fills = F.coalesce((F.col("position") == F.col("fill_position")) & F.col("doc_id").eqNullSafe(F.col("fill_id")), F.lit(False))
    copies = F.col("whole") + (F.col("drawn") | fills).cast("long")
    mixed = ranked.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
                         (copies * F.col("size")).alias("taken"))
    return keep(mixed, "mix", (sizes, targets, coarse, fine, stops, fillers))
