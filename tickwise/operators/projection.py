"""Monte Carlo projection of an investment under normal daily returns.

Each ticker's paths are split into fixed-size chunks.  A chunk is one row
(ticker, chunk, mu, sigma); Spark spreads the chunks over tasks and a
vectorised NumPy kernel simulates all paths of a chunk at once.  The draws
of a chunk come from a generator seeded by (seed, ticker, chunk), so the
result does not depend on partitioning or task retries.  Partial sums per
chunk are added up by a grouped aggregate.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

CHUNK_PATHS = 1000


def _simulate_chunk(mu: float, sigma: float, paths: int, steps: int, initial: float,
                    contribution: float, seed_parts) -> np.ndarray:
    rng = np.random.default_rng(list(seed_parts))
    value = np.full(paths, float(initial))
    for _ in range(steps):
        growth = rng.normal(mu, sigma, paths)
        value = value * (1.0 + growth) + contribution
    return value


def project_values(moments: DataFrame, paths: int = 10_000, steps: int = 252,
                   initial: float = 100_000.0, contribution: float = 0.0,
                   seed: int = 20_221_230, key: str = "ticker") -> DataFrame:
    """Expected and simulated final value per series, with a contribution added after every step.

    ``moments`` holds (key, mu, sigma).  ``expected`` and ``deviation`` are
    the exact mean and standard deviation of the final value; ``simulated``
    is the mean over ``paths`` simulated paths.
    """
    n_chunks = -(-paths // CHUNK_PATHS)
    chunks = (moments.select(key, "mu", "sigma",
                             F.explode(F.sequence(F.lit(0), F.lit(n_chunks - 1))).alias("chunk"))
              .repartition(key, "chunk"))

    def simulate(batches):
        for pdf in batches:
            totals = []
            for row in pdf.itertuples(index=False):
                size = min(CHUNK_PATHS, paths - int(row.chunk) * CHUNK_PATHS)
                name = str(getattr(row, key))
                finals = _simulate_chunk(float(row.mu), float(row.sigma), size, steps, initial,
                                         contribution, (seed, zlib.crc32(name.encode()), int(row.chunk)))
                totals.append((name, float(finals.sum()), size))
            yield pd.DataFrame(totals, columns=[key, "total", "paths"])

    sums = chunks.mapInPandas(simulate, f"{key} string, total double, paths long")
    simulated = sums.groupBy(key).agg((F.sum("total") / F.sum("paths")).alias("simulated"))
    growth = 1 + F.col("mu")

    def step(state, _):
        mean, variance = state["mean"], state["variance"]
        spread = F.col("sigma") * F.col("sigma") * (variance + mean * mean)
        return F.struct((growth * mean + contribution).alias("mean"), (growth * growth * variance + spread).alias("variance"))

    start = F.struct(F.lit(float(initial)).alias("mean"), F.lit(0.0).alias("variance"))
    final = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step)
    return (moments.join(simulated, key).withColumn("final", final)
            .select(key, "mu", "sigma", F.col("final.mean").alias("expected"),
                    F.sqrt("final.variance").alias("deviation"), "simulated"))
