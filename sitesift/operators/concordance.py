"""Which libraries come from one individual: genotypes of all library pairs compared in one pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASES = ("A", "C", "G", "T")


def library_types(pile: DataFrame, min_baseq: int = 20, min_mapq: int = 30, min_depth: int = 8,
                  min_share: float = 0.2) -> DataFrame:
    """The set of common bases (``type``, a string) of each library at each position with enough good bases."""
    good = pile.where((F.col("baseq") >= min_baseq) & (F.col("mapq") >= min_mapq) & F.col("base").isin(*BASES))
    counts = good.groupBy("chrom", "pos", "sample_id").agg(
        F.count("*").alias("n"), *[F.count_if(F.col("base") == b).alias(b) for b in BASES])
    common = F.concat(*[F.when(F.col(b) >= F.col("n") * min_share, b).otherwise("") for b in BASES])
    return counts.where(F.col("n") >= min_depth).select("chrom", "pos", "sample_id", common.alias("type"))


def library_pairs(types: DataFrame, targets: dict[str, str], controls: dict[str, str]) -> DataFrame:
    """How often each target and control library have the same type, at positions where types differ at all.

    ``targets`` and ``controls`` map library ids to individuals. Every pair has a
    row, also without common positions (n_sites 0, concordance null).
    best_match marks the control libraries with a target library's highest
    concordance. Each position meets the pairs once, in one row that holds its
    libraries' types.
    """
    def literal(names: dict[str, str]) -> Column:
        return F.array(*[F.struct(F.lit(s).alias("sample"), F.lit(i).alias("individual")) for s, i in sorted(names.items())]) \
            if names else F.array().cast("array<struct<sample:string,individual:string>>")

    spark = types.sparkSession
    sites = (types.where(F.col("sample_id").isin(*targets, *controls)).groupBy("chrom", "pos")
             .agg(F.map_from_entries(F.collect_list(F.struct("sample_id", "type"))).alias("types"))
             .where(F.size(F.array_distinct(F.map_values("types"))) > 1))

    def typed(names: dict[str, str], alias: str) -> Column:
        both = F.transform(literal(names), lambda x: F.struct(x["sample"].alias(alias), F.try_element_at("types", x["sample"]).alias(f"{alias}_type")))
        return F.filter(both, lambda x: x[f"{alias}_type"].isNotNull())

    seen = (sites.select("types", F.inline(typed(targets, "target_sample")))
            .select("target_sample", "target_sample_type", F.inline(typed(controls, "control_sample")))
            .groupBy("target_sample", "control_sample").agg(
                F.count("*").alias("n_sites"), F.count_if(F.col("target_sample_type") == F.col("control_sample_type")).alias("n_same")))
    pairs = (spark.range(1).select(F.explode(literal(targets)).alias("t")).select("t", F.explode(literal(controls)).alias("c"))
             .select(F.col("t.sample").alias("target_sample"), F.col("c.sample").alias("control_sample"),
                     (F.col("t.individual") == F.col("c.individual")).alias("same_individual")))
    out = pairs.join(seen, ["target_sample", "control_sample"], "left").fillna(0, ["n_sites", "n_same"])
    out = out.withColumn("concordance", F.try_divide("n_same", "n_sites"))
    best = out.groupBy("target_sample").agg(F.max("concordance").alias("best"))
    return out.join(best, "target_sample").select(
        *pairs.columns, "n_sites", "n_same", "concordance",
        F.coalesce(F.col("concordance") == F.col("best"), F.lit(False)).alias("best_match"))
