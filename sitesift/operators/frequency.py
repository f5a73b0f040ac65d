"""Maximum-likelihood alternate allele frequency from genotype likelihoods.

For a biallelic site with per-call likelihoods L_g = 10^(-PL_g/10) and
Hardy-Weinberg weights (1-f)², 2f(1-f), f², the site likelihood is
Π_calls Σ_g w_g(f) L_g. It need not be unimodal, so instead of expectation
maximisation from one start (which can stop on a local peak or crawl towards
a boundary) the maximiser is found by a grid over [0, 1] refined twice around
the best point, vectorised over the calls of a site in NumPy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesift.session import ship_package


def _loglik(lik: np.ndarray, f: np.ndarray) -> np.ndarray:
    w = np.stack([(1 - f) ** 2, 2 * f * (1 - f), f ** 2])          # 3 × grid
    per_call = lik @ w                                              # calls × grid
    return np.log(np.maximum(per_call, 1e-300)).sum(axis=0)


def ml_frequency(pls: list[list[int]]) -> float | None:
    """The f in [0, 1] maximising the likelihood of the calls' PL triples; None without calls."""
    if not pls:
        return None
    lik = np.power(10.0, -np.asarray(pls, dtype=np.float64) / 10.0)
    grid = np.linspace(0.0, 1.0, 1001)
    best = grid[int(np.argmax(_loglik(lik, grid)))]
    for half_width, points in ((1e-3, 401), (1e-5, 401)):
        g = np.clip(np.linspace(best - half_width, best + half_width, points), 0.0, 1.0)
        best = g[int(np.argmax(_loglik(lik, g)))]
    return float(best)


def allele_frequency(sites: DataFrame) -> DataFrame:
    """Per biallelic site (one-base ALT): calls used and the ML alternate allele frequency."""
    ship_package(sites.sparkSession)

    @F.pandas_udf("double")
    def freq(pls: pd.Series) -> pd.Series:
        return pd.Series([ml_frequency([list(p) for p in x]) if x is not None and len(x) else None
                          for x in pls], dtype="float64")

    used = F.filter("calls", lambda c: c["pl"].isNotNull() & (F.size(c["pl"]) == 3))
    s = (sites.filter((F.length("alt") == 1) & (F.col("alt") != "."))
         .withColumn("_pls", F.transform(used, lambda c: c["pl"])))
    return s.select("chrom", "pos", F.size("_pls").cast("int").alias("n_used"),
                    F.when(F.size("_pls") > 0, freq("_pls")).alias("freq"))
