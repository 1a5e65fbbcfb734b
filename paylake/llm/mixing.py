"""Mixing sources to target weights by entropy balancing, in DataFrame functions alone.

Each source has a target number of words. Entropy balancing looks for document rates that
meet the targets and stay as close as possible, in relative entropy over words, to taking
every document once. The rates are exponentials exp(lambda) of the dual's solution, with
one multiplier per source since every document counts towards one source. Newton steps
run for all sources in parallel. The rates are then rounded into whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
NEWTON_STEPS = 40
CELLS = 64  # of a source's documents of similar size, rounded one by one


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most: int = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words of each source.

    Sources in order, null last, take the weights in turn and share ``share`` times all
    words. A target stops at ``most`` times its source's words, and the excess goes to the
    others by weight until none is above: then every open source gets the same words per
    unit of weight, so the sources fill up in order of words per weight.
    The windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
              .withColumn("most", F.col("source_size") * F.lit(float(most))))
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), F.col("source").cast("binary"))
    before, after = (filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    # The first source that its share does not fill sets the level for it and all after it.
    settled = F.min(F.when(F.col("level") <= F.col("most") / F.col("weight"), F.struct("nth", "level"))).over(everything)
    return (totals.withColumn("level", level).withColumn("nth", F.row_number().over(filling))
            .withColumn("settled", settled)
            .select("source", "source_size", F.when(F.col("nth") >= F.col("settled.nth"), F.col("settled.level") * F.col("weight"))
                    .otherwise(F.col("most")).alias("target")))


def balanced_rate(size: Column, target: Column, steps: int = NEWTON_STEPS) -> Column:
    """exp(lambda) at the minimum of the dual size * exp(lambda) - target * lambda, by Newton steps.

    A step down is at most 1, as the dual's curvature grows above the minimum. Sources
    without words or target have rate 0.
    """
    step = lambda at, _: at - (size * F.exp(at) - target) / (size * F.exp(at))
    solved = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), F.lit(0.0), step)
    return F.when((size > 0) & (target > 0), F.exp(solved)).otherwise(0.0)


def _extra_cells(cells: Column, part: Column) -> Column:
    """The cells whose documents get one copy more, so that ``part`` of all words gets one.

    Goes through the cells from large to small documents and carries what is still owed,
    so that what rounding leaves open is about half of a cell of small documents.
    """
    start = F.struct(F.lit(0.0).alias("owed"), F.array().cast("array<struct<tier:int,cell:int>>").alias("taken"))

    def visit(at: Column, cell: Column) -> Column:
        owed = at["owed"] + part * cell["words"]
        take = (owed * 2 >= cell["words"]) & (cell["words"] > 0)
        return F.struct(F.when(take, owed - cell["words"]).otherwise(owed).alias("owed"),
                        F.when(take, F.concat(at["taken"], F.array(F.struct(cell["tier"].alias("tier"), cell["cell"].alias("cell")))))
                        .otherwise(at["taken"]).alias("taken"))

    return F.aggregate(cells, start, visit)["taken"]


def document_sizes(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words; a null text has none."""
    return documents.select("doc_id", F.col("source").cast("string").alias("source"),
                            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"))


def mix_sources(sizes: DataFrame) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (copies * size).

    ``sizes`` has ``doc_id``, ``source`` and ``size`` and is checkpointed first. Which
    documents get one copy more depends on their ids alone, so reruns agree; repeated rows
    with the same id get the same copies. Empty documents are taken at their source's
    whole rate and add no words. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(sizes.sparkSession)
    placed = sizes.withColumn("tier", F.coalesce(F.floor(F.log2(F.col("size"))), F.lit(-1)).cast("int")) \
        .withColumn("cell", F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)).cast("int")).checkpoint()
    targets = source_targets(placed.groupBy("source").agg(F.sum("size").alias("size")))
    rated = targets.withColumn("rate", balanced_rate(F.col("source_size"), F.col("target")))
    # Targets at a whole number of copies must not fall short of it by rounding.
    whole = F.floor(F.col("rate") + 1e-9)
    cells = (placed.groupBy("source", "tier", "cell").agg(F.sum("size").alias("words"))
             .groupBy("source").agg(F.sort_array(F.collect_list(F.struct("tier", "cell", "words")), asc=False).alias("cells")))
    planned = (cells.join(rated, cells["source"].eqNullSafe(rated["source"])).drop(rated["source"])
               .withColumn("whole", whole)
               .withColumn("extra", _extra_cells(F.col("cells"), F.greatest(F.col("rate") - F.col("whole"), F.lit(0.0)))))
    plan = planned.select(F.col("source").alias("_source"), "source_size", "target", "whole", "extra", F.explode("cells").alias("c")) \
        .select("_source", "source_size", "target", F.col("c.tier").alias("_tier"), F.col("c.cell").alias("_cell"),
                (F.col("whole") + F.array_contains("extra", F.struct(F.col("c.tier"), F.col("c.cell"))).cast("int")).alias("copies"))
    return (placed.join(plan, placed["source"].eqNullSafe(plan["_source"]) & (placed["tier"] == plan["_tier"])
                        & (placed["cell"] == plan["_cell"]))
            .select("doc_id", "size", "source_size", "target", F.col("copies").cast("int").alias("copies"),
                    (F.col("copies") * F.col("size")).cast("bigint").alias("taken")))
