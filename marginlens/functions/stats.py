"""Distributed statistics the built-in aggregates do not give at any group size.

``exact_percentiles`` finds percentiles of every group without gathering a large
group in one task: a mergeable quantile sketch brackets each percentile in a
narrow value range, exact counts locate its rank inside that bracket, and only
the distinct values inside the bracket are ranked.  The bracket holds about
``6 / accuracy`` of a group's values, so even a group with a third of all rows
sorts a small slice.

``consecutive_difference_stddev`` gives the sample standard deviation of the
differences between consecutive values of ordered series: differences are
taken inside short time buckets in parallel, and the differences across bucket
edges come from one first/last row per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def median_bracket(value: str, accuracy: int = 10000) -> list:
    """Aggregates ``_n`` and ``_b`` (bracket around the median) for ``exact_median_within``.

    They can be computed in the same ``groupBy`` as other statistics of the groups.
    """
    return _brackets(value, [0.5], accuracy)


def _brackets(value: str, fractions: list[float], accuracy: int) -> list:
    """Group size and a narrow value range around each percentile.

    The range reaches two ranks further than the sketch can err.  Groups of up to
    ``accuracy`` values get none (NULL): all of their values are ranked.
    """
    margin = 3.0 / accuracy
    bounds = F.array(*[F.lit(f + side) for f in fractions for side in (-margin, margin)])
    n = F.count(F.col(value))
    return [n.alias("_n"), F.when(n > accuracy, F.percentile_approx(value, bounds, accuracy)).alias("_b")]


def exact_median(
    df: DataFrame, keys: list[str], value: str, accuracy: int = 10000
) -> DataFrame:
    """Exact median of ``value`` per ``keys`` (mean of the two middle values when even).

    Rows with a NULL value are ignored.
    """
    return exact_percentiles(df, keys, value, {"median": 0.5}, accuracy).drop("n")


def exact_percentiles(
    df: DataFrame, keys: list[str], value: str, fractions: dict[str, float], accuracy: int = 10000
) -> DataFrame:
    """Exact percentiles of ``value`` per ``keys``, interpolated between neighbouring values.

    ``fractions`` names the result columns and their fractions; ``n`` is the
    number of values.  Rows with a NULL value are ignored.
    """
    values = df.select(*keys, value).filter(F.col(value).isNotNull())
    brackets = values.groupBy(*keys).agg(*_brackets(value, list(fractions.values()), accuracy))
    return _percentiles_within(values, brackets, keys, value, fractions)


def exact_median_within(values: DataFrame, brackets: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact medians from the group brackets of ``median_bracket`` (keys, ``_n``, ``_b``)."""
    return _percentiles_within(values, brackets, keys, value, {"median": 0.5}).drop("n")


def _percentiles_within(
    values: DataFrame, brackets: DataFrame, keys: list[str], value: str, fractions: dict[str, float]
) -> DataFrame:
    """Percentiles from group brackets, in one aggregation of the values.

    Values below a bracket are only counted and those above it are left out;
    values inside are counted per distinct value.  Both collapse map-side, so
    even a group with most of all rows ranks a small slice.  The bracket table
    has one row per group; its join carries no broadcast hint, so adaptive
    execution decides by its measured size.
    """
    tagged = (
        values.select(*keys, value).filter(F.col(value).isNotNull())
        .join(brackets.select(*keys, "_n", "_b"), keys)
    )
    places = []
    for k in range(len(fractions)):
        low, high = F.col("_b")[2 * k], F.col("_b")[2 * k + 1]
        point = F.when(low.isNull() | (F.col(value) >= low), F.col(value))
        places.append(F.when(high.isNull() | (F.col(value) <= high), F.struct(F.lit(k).alias("k"), point.alias("v"))))
    counted = (
        tagged.select(*keys, "_n", F.explode(F.array_compact(F.array(*places))).alias("_p"))
        .groupBy(*keys, F.col("_p.k").alias("_k"), F.col("_p.v").alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"), F.first("_n").alias("_n"))
    )
    running = Window.partitionBy(*keys, "_k").orderBy(F.col("_v").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    position = F.array(*[F.lit(float(f)) for f in fractions.values()])[F.col("_k")] * (F.col("_n") - 1)
    neighbours = (
        counted.withColumns({"_cum": F.sum("_c").over(running), "_at": position})
        .groupBy(*keys, "_k")
        .agg(
            F.min(F.when(F.col("_cum") > F.floor("_at"), F.col("_v"))).alias("_low"),
            F.min(F.when(F.col("_cum") > F.ceil("_at"), F.col("_v"))).alias("_high"),
            F.first(F.col("_at") - F.floor("_at")).alias("_part"),
            F.first("_n").alias("_n"),
        )
    )
    between = F.when(F.col("_low") == F.col("_high"), F.col("_low")).otherwise(
        F.col("_low") * (1 - F.col("_part")) + F.col("_high") * F.col("_part")
    )
    return neighbours.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_k") == k, between)).alias(name) for k, name in enumerate(fractions)],
        F.first("_n").alias("n"),
    )


def values_above(df: DataFrame, keys: list[str], value: str, slices: int = 256, accuracy: int = 10000) -> DataFrame:
    """How many values of a group are greater than each of its distinct values: keys, ``value`` and ``n_above``.

    Equal values collapse map-side.  Groups of more than ``accuracy`` values are cut into ``slices`` value ranges
    by a quantile sketch; each range is counted on its own and begins with the total of the ranges above it, so no
    task orders a whole large group.  The cuts only divide the work, the counts are exact.
    """
    values = df.select(*keys, value).filter(F.col(value).isNotNull())
    cuts = F.percentile_approx(value, F.array(*[F.lit(k / slices) for k in range(1, slices)]), accuracy)
    groups = values.groupBy(*keys).agg(F.when(F.count(F.lit(1)) > accuracy, cuts).alias("_cuts"))
    counted = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c")).join(groups, keys)
    below = F.size(F.filter(F.coalesce("_cuts", F.array().cast("array<double>")), lambda cut: cut < F.col(value)))
    sliced = counted.select(*keys, value, "_c", below.alias("_slice"))
    down = Window.partitionBy(*keys).orderBy(F.desc("_slice"))
    totals = sliced.groupBy(*keys, "_slice").agg(F.sum("_c").alias("_total"))
    above = totals.select(*keys, "_slice", (F.sum("_total").over(down) - F.col("_total")).alias("_above"))
    within = Window.partitionBy(*keys, "_slice").orderBy(F.desc(value))
    return sliced.join(above, [*keys, "_slice"]).select(
        *keys, value, (F.col("_above") + F.sum("_c").over(within) - F.col("_c")).alias("n_above")
    )


def consecutive_difference_stddev(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: Column,
    value: str,
) -> DataFrame:
    """Sample standard deviation of consecutive differences of ``value`` per ``keys``.

    Rows are ordered by ``order`` within each key; ``bucket`` must be monotone
    in that order and constant within runs of it (for example the day of a
    timestamp).  Returns keys, ``n_diffs`` and ``stddev`` (NULL below two
    differences).
    """
    # Both parts below need whole buckets, and share this one exchange.
    rows = df.select(*keys, *order, value).withColumn("_bucket", bucket).repartition(*keys, "_bucket")
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    inner_diffs = rows.select(
        *keys, (F.col(value) - F.lag(value).over(within)).alias("_d")
    ).filter(F.col("_d").isNotNull())
    position = F.struct(*order)
    edges = rows.groupBy(*keys, "_bucket").agg(
        F.min_by(value, position).alias("_first"), F.max_by(value, position).alias("_last")
    )
    across = Window.partitionBy(*keys).orderBy("_bucket")
    edge_diffs = edges.select(
        *keys, (F.col("_first") - F.lag("_last").over(across)).alias("_d")
    ).filter(F.col("_d").isNotNull())
    return (
        inner_diffs.unionByName(edge_diffs)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_diffs"), F.stddev_samp("_d").alias("stddev"))
    )
