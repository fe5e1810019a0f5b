"""Least squares with entity and time effects on unbalanced panels of any number of entities.

The entity effects are removed by taking means, in Spark; what is left of the time indicators then gives one
small system with a row per point in time, which is solved exactly.  Only that system and sums over the terms
reach the driver, so entities may be companies by the million; the side with few values has to be the time.
Several regressions of one form, such as one for each horizon, are fitted together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginlens.plans.workspace import ensure_checkpoint_dir

#: Share of a term's variation that has to be left beside the effects, and beside the other terms.
TOLERANCE = 1e-9


@dataclass
class Fit:
    """One regression: coefficient and clustered standard error of each term, None where it is not identified."""

    coefficients: dict[str, float | None]
    std_errors: dict[str, float | None]
    n_obs: int = 0
    n_entities: int = 0
    n_times: int = 0
    #: Independent parameters, effects included.
    n_parameters: int = 0


def no_fit(terms) -> Fit:
    """The result without any rows."""
    return Fit(dict.fromkeys(terms), dict.fromkeys(terms))


def fit_fixed_effects(data: DataFrame, outcome: str, terms, entity: str, time: str, by: str | None = None) -> dict:
    """Fit ``outcome`` on ``terms`` with effects for ``entity`` and ``time``: one ``Fit`` per value of ``by``.

    Equal to ordinary least squares with an indicator for every entity and time.  Rows with a missing value
    are left out, and groups without rows have no fit.  A term without variation beside the effects is not
    identified; if the other terms are collinear, none is.  Standard errors are clustered by entity, without
    small-sample correction.  Without ``by`` the only key is 0.
    """
    ensure_checkpoint_dir(data.sparkSession)
    values = [f"v{k}" for k in range(len(terms) + 1)]
    rows = data.select(
        (F.col(by) if by else F.lit(0)).alias("g"), F.col(entity).alias("e"), F.col(time).alias("t"),
        *[F.col(c).cast("double").alias(v) for c, v in zip((outcome, *terms), values, strict=True)],
    ).dropna().checkpoint()

    effects, ranks = _time_effects(rows, values)
    if not effects:
        return {}
    net = _without_means(_joined(rows, "t", effects).select("g", "e", *[(F.col(v) - F.col("_of")[k]).alias(v) for k, v in enumerate(values)]), values).checkpoint()
    sizes = {r.g: r for r in rows.groupBy("g").agg(F.count("*").alias("n"), F.count_distinct("e").alias("e"), F.count_distinct("t").alias("t"), F.array(*[F.sum(F.col(v) ** 2) for v in values[1:]]).alias("squares")).collect()}
    fits, solved = {}, {}
    for g, total in _products(net, values).items():
        used, solution, inverse = _solved(total, np.array(sizes[g].squares))
        solved[g] = used, solution, inverse
        fits[g] = no_fit(terms)
        fits[g].coefficients |= {terms[k]: float(solution[k]) for k in used}
        fits[g].n_obs, fits[g].n_entities, fits[g].n_times = sizes[g].n, sizes[g].e, sizes[g].t
        fits[g].n_parameters = sizes[g].e + ranks[g] + len(used)
    rest = F.col("v0") - sum((F.col("_of")[k] * F.col(v) for k, v in enumerate(values[1:])), F.lit(0.0))
    scores = _joined(net, None, [(g, x[1].tolist()) for g, x in solved.items()])
    scores = scores.groupBy("g", "e").agg(*[F.sum(F.col(v) * rest).alias(v) for v in values[1:]])
    for g, meat in _products(scores, values[1:]).items():
        used, _, inverse = solved[g]
        spread = np.sqrt(np.maximum(np.diag(inverse @ meat @ inverse), 0.0))
        fits[g].std_errors |= {terms[k]: float(spread[k]) for k in used}
    return fits


def _joined(rows: DataFrame, key: str | None, found: list[tuple]) -> DataFrame:
    """Rows with ``_of``, an array of numbers found for their group (and ``key``); one small row for each."""
    keys = ["g", key] if key else ["g"]
    schema = T.StructType([*[rows.schema[k] for k in keys], T.StructField("_of", T.ArrayType(T.DoubleType()))])
    return rows.join(F.broadcast(rows.sparkSession.createDataFrame(found, schema)), keys)


def _without_means(rows: DataFrame, values: list[str]) -> DataFrame:
    """Values less their entity's mean; means are joined back, so an entity's rows stay where they are."""
    means = rows.groupBy("g", "e").agg(*[F.avg(v).alias(f"_{v}") for v in values])
    return rows.join(means, ["g", "e"]).select("g", "e", *[(F.col(v) - F.col(f"_{v}")).alias(v) for v in values])


def _products(rows: DataFrame, values: list[str]) -> dict:
    """Sums of products of all pairs of values, as a matrix for each group."""
    pairs: list[Column] = [F.sum(F.col(a) * F.col(b)).alias(f"{a}{b}") for a in values for b in values]
    return {r[0]: np.array(r[1:], float).reshape(len(values), -1) for r in rows.groupBy("g").agg(*pairs).collect()}


def _time_effects(rows: DataFrame, values: list[str]) -> tuple[list[tuple], dict]:
    """(group, time, effect on each value) beside the entity effects, and the rank of the time indicators."""
    cells = rows.groupBy("g", "e", "t").agg(F.count("*").alias("n"), *[F.sum(v).alias(v) for v in values])
    entities = cells.groupBy("g", "e").agg(
        F.collect_list(F.struct("t", "n")).alias("times"), F.sum("n").alias("size"), F.array(*[F.sum(v) for v in values]).alias("sums")
    ).checkpoint()  # an entity has one item for each point in time
    one = entities.select("g", "size", "times", "sums", F.explode("times").alias("a"))
    shared = one.select("g", "size", "a", F.explode("times").alias("b")).groupBy("g", F.col("a.t").alias("a"), F.col("b.t").alias("b"))
    shared = shared.agg(F.sum(F.col("a.n") * F.col("b.n") / F.col("size")).alias("n")).collect()
    means = one.groupBy("g", F.col("a.t").alias("t")).agg(*[F.sum(F.col("a.n") * F.col("sums")[k] / F.col("size")).alias(f"_{v}") for k, v in enumerate(values)])
    totals = rows.groupBy("g", "t").agg(F.count("*").alias("n"), *[F.sum(v).alias(v) for v in values]).join(means, ["g", "t"])
    totals = totals.select("g", "t", "n", F.array(*[F.col(v) - F.col(f"_{v}") for v in values]).alias("left")).collect()
    effects, ranks = [], {}
    for g in {r.g for r in totals}:
        own = [r for r in totals if r.g == g]
        place = {r.t: k for k, r in enumerate(own)}
        system = np.diag([float(r.n) for r in own])
        for r in shared:
            if r.g == g:
                system[place[r.a], place[r.b]] -= r.n
        # Each time's count scales its row and column, so that rare times weigh as much as common ones.
        scale = 1 / np.sqrt([r.n for r in own])
        scaled = system * np.outer(scale, scale)
        found = np.linalg.pinv(scaled, rcond=TOLERANCE, hermitian=True) @ (scale[:, None] * np.array([r.left for r in own])) * scale[:, None]
        effects += [(g, r.t, found[k].tolist()) for k, r in enumerate(own)]
        ranks[g] = int(np.linalg.matrix_rank(scaled, tol=TOLERANCE, hermitian=True))
    return effects, ranks


def _solved(total: np.ndarray, squares: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Identified terms, their coefficients and the inverse of their products; zeros for all other terms."""
    products, outcome = total[1:, 1:], total[1:, 0]
    solution, inverse = np.zeros(len(outcome)), np.zeros_like(products)
    used = [k for k in range(len(outcome)) if products[k, k] > TOLERANCE * squares[k]]
    length = np.sqrt(np.diag(products)[used])
    scaled = products[np.ix_(used, used)] / np.outer(length, length)
    if not used or np.linalg.cond(scaled) >= 1 / TOLERANCE:
        return [], solution, inverse
    inverse[np.ix_(used, used)] = np.linalg.inv(scaled) / np.outer(length, length)
    return used, inverse @ outcome, inverse
