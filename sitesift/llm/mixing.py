"""Mixing documents to target weights by iterative proportional fitting.

Token weights are summed per cell (a combination of source, language and topic),
and the cells are scaled until each column's totals meet its targets at once.
A cell's fitted weight over its own tokens is the probability with which its
documents are drawn; no cell can give more than it has. The draw depends on the
document id alone, so it can be repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitesift.llm.names import free_names
from sitesift.operators.broadcast import bounded_broadcast
from sitesift.session import materialize

#: Fitting ends when no weight moves by more than this share in a round. The share grows
#: a little each round, so that it also ends where targets contradict each other.
TOLERANCE, EASING = 0.005, 1.1


def tempered_targets(cells: DataFrame, column: str, power: float = 0.7) -> DataFrame:
    """Target shares (``value``, ``share``) that flatten a column's token shares by ``power``."""
    sums = cells.groupBy(F.col(column).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("x"))
    return sums.crossJoin(F.broadcast(sums.agg(F.sum("x").alias("all")))).select("value", (F.col("x") / F.col("all")).alias("share"))


def fitted_cells(cells: DataFrame, targets: dict[str, DataFrame], keep_share: float) -> DataFrame:
    """``cells`` with ``probability``: their weights meet all targets, and sum to ``keep_share`` of all tokens.

    Fitting goes on until the weights stop moving; targets that the cells cannot
    fill stay partly unfilled. The weights are stored after each round, so plans
    stay small however many it takes.
    """
    total = cells.agg(F.sum("tokens")).first()[0]
    if not total:
        return cells.withColumn("probability", F.lit(0.0))
    cells = cells.withColumn("weight", F.col("tokens") * keep_share)
    for column, target in targets.items():
        share = target.withColumnRenamed("share", f"_share_{column}")
        cells = cells.join(share, F.col(column).eqNullSafe(F.col("target_value")), "left").drop("target_value")
    cells = materialize(cells, "cells")
    moved, accepted = 1.0, TOLERANCE
    while moved > accepted:
        step = cells.withColumn("old", F.col("weight"))
        for column in targets:
            # The window spans cells, not documents: one value's combinations with the other columns.
            now = F.sum("weight").over(Window.partitionBy(column))
            factor = F.coalesce(F.try_divide(F.col(f"_share_{column}") * keep_share * total, now), F.lit(1.0))
            step = (step.withColumn("_factor", factor)
                    .withColumn("weight", F.least("tokens", F.col("weight") * F.col("_factor"))).drop("_factor"))
        stored = materialize(step, "cells")
        moved = stored.agg(F.max(F.abs(F.try_divide("weight", "old") - 1))).first()[0] or 0.0
        cells, accepted = stored.drop("old"), accepted * EASING
    return cells.select(*targets, (F.col("weight") / F.col("tokens")).alias("probability"))


def mixed(docs: DataFrame, columns: dict[str, Column], tokens: Column, keep_share: float = 0.7,
          id_col: str = "doc_id", targets: dict[str, DataFrame] | None = None) -> DataFrame:
    """The drawn documents, with a struct column ``mix`` of their cell values and ``probability``.

    ``columns`` names the marginals and how to compute them; null is a value like
    any other. ``targets`` gives a table (``value``, ``share``) for a marginal; the
    others are flattened by ``tempered_targets``. Documents without tokens carry
    no weight and are never drawn. Rows with equal ids are drawn together.
    """
    cell, probability = free_names(docs, "cell", "probability")
    marked = docs.drop("mix").withColumn("mix", F.struct(
        *[expression.cast("string").alias(name) for name, expression in columns.items()],
        F.coalesce(tokens, F.lit(0)).cast("double").alias("tokens")))
    cells = materialize(marked.select("mix.*").where("tokens > 0").groupBy(*columns).agg(F.sum("tokens").alias("tokens")),
                        "cells")
    given = targets or {}
    targets = {c: materialize((given[c] if c in given else tempered_targets(cells, c))
                              .select(F.col("value").alias("target_value"), "share"), "targets") for c in columns}
    cells = fitted_cells(cells, targets, keep_share).select(
        F.struct(*columns).alias(cell), F.col("probability").alias(probability))
    same = [F.col("mix")[c].eqNullSafe(F.col(cell)[c]) for c in columns]
    chance = (F.pmod(F.xxhash64(F.col(id_col), F.lit("mix")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return (marked.join(bounded_broadcast(cells, 100_000), same).where(F.col("mix.tokens") > 0)
            .where(chance < F.col(probability))
            .withColumn("mix", F.col("mix").withField("probability", F.col(probability)))
            .drop(cell, probability))
