"""Size distributions of particles, with exact percentiles of groups of any size.

An exact percentile is the value at a rank.  Areas are counted per value before they are
shuffled, and put in buckets that rise with the area.  Running totals over the few buckets of
a group tell in which one each rank lies; only those are sorted, each as a task of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP = ("algae_type", "tpu_id", "reactor_id", "measured_date")
PERCENTILES = {"p10_area": 0.1, "median_area": 0.5, "p90_area": 0.9}
#: Buckets for each doubling of the area.
BUCKETS_PER_DOUBLING = 256


def measured_date(timestamp: Column) -> Column:
    """The date that a particle's timestamp begins with (``yyyy-MM-dd``), NULL if it isn't one."""
    day = F.substring(timestamp, 1, 10)
    return F.when(day.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), day.try_cast("date"))


def percentiles_by_rank(counted: DataFrame, keys: Sequence[str], value: str, count: str, wanted: dict[str, float]) -> DataFrame:
    """Exact percentiles per key of positive values that occur ``count`` times each.

    With n values numbered from 0 in ascending order, percentile p is the value at position
    p * (n - 1), interpolated between its neighbours.
    """
    bucketed = counted.withColumn("_bucket", F.floor(F.log2(value) * BUCKETS_PER_DOUBLING))
    totals = bucketed.groupBy(*keys, "_bucket").agg(F.sum(count).alias("_inside"))
    group = Window.partitionBy(*keys)
    buckets = totals.withColumns({"_upto": F.sum("_inside").over(group.orderBy("_bucket")), "_total": F.sum("_inside").over(group)})
    position = {name: F.lit(p) * (F.col("_total") - 1) for name, p in wanted.items()}
    ranks = {f"_{end}_{name}": f(at) for name, at in position.items() for end, f in (("low", F.floor), ("high", F.ceil))}
    inside = lambda rank: (rank >= F.col("_upto") - F.col("_inside")) & (rank < F.col("_upto"))
    needed = buckets.withColumns(ranks).where(F.array_max(F.array(*[inside(F.col(r)) for r in ranks])))
    ordered = Window.partitionBy(*keys, "_bucket").orderBy(value)
    found = bucketed.join(needed, [*keys, "_bucket"]).withColumn("_last", F.col("_upto") - F.col("_inside") + F.sum(count).over(ordered))
    at = lambda rank: F.max(F.when((F.col(rank) < F.col("_last")) & (F.col(rank) >= F.col("_last") - F.col(count)), F.col(value)))
    values = found.groupBy(*keys).agg(F.first("_total").alias("_total"), *[at(rank).alias(rank) for rank in ranks])
    between = {
        name: F.col(f"_low_{name}") + (F.col(f"_high_{name}") - F.col(f"_low_{name}")) * (spot - F.floor(spot)) for name, spot in position.items()
    }
    return values.select(*keys, *[c.alias(name) for name, c in between.items()])


def count_areas(rows: DataFrame) -> DataFrame:
    """How often each area occurs per algae type, TPU, reactor and measured date of parsed particle rows."""
    return rows.withColumn("measured_date", measured_date(F.col("timestamp"))).groupBy(*GROUP, "area").agg(F.count(F.lit(1)).alias("_n"))


def size_distribution(counted: DataFrame) -> DataFrame:
    """From ``count_areas``: particle count, mean area, percentiles of the area and mean
    diameter of a circle of that area.

    Particles without a valid date or with area 0 are left out.
    """
    counted = counted.where("measured_date IS NOT NULL AND area > 0")
    mean = lambda c: F.sum(c * F.col("_n")) / F.sum("_n")
    sizes = counted.groupBy(*GROUP).agg(
        F.sum("_n").alias("particle_count"), mean(F.col("area")).alias("mean_area"), mean(2 * F.sqrt(F.col("area") / F.pi())).alias("mean_diameter")
    )
    return sizes.join(percentiles_by_rank(counted, GROUP, "area", "_n", PERCENTILES), list(GROUP)).select(
        *GROUP, "particle_count", "mean_area", *PERCENTILES, "mean_diameter"
    )


# Reference SQL; fill {particles_sql} with that of the parsed rows of all files.
PARTICLE_SIZES_SQL = """
SELECT algae_type, tpu_id, reactor_id, TRY_CAST(timestamp[1:10] AS DATE) AS measured_date, count(*) AS particle_count,
       avg(area) AS mean_area, quantile_cont(area, 0.1) AS p10_area, median(area) AS median_area, quantile_cont(area, 0.9) AS p90_area,
       avg(2 * sqrt(area / pi())) AS mean_diameter
FROM ({particles_sql})
WHERE area > 0 AND regexp_full_match(timestamp[1:10], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(timestamp[1:10] AS DATE) IS NOT NULL
GROUP BY ALL
"""
