"""Estimate question difficulty with a Rasch model, which adjusts for student ability.

A student of ability ``a`` answers a question of difficulty ``b`` correctly with probability
``1 / (1 + exp(b - a))``. The fit minimizes the negative log-likelihood plus an L2 penalty (half the
sum of squared parameters), which keeps estimates finite when responses are all right or all wrong.

There is one parameter per student and per question, so the parameters are stored in a DataFrame.
Responses are partitioned once into *tiles* of bounded size and cached. Each iteration shuffles
the parameters to the tiles that use them, sums the per-tile derivatives, and saves one step.
Diagonal Newton steps alone would need hundreds of iterations. Anderson acceleration over the
most recent steps (Walker and Ni, 2011) reduces that to about ten.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import closing
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from gradelake.operators.frames import union_all
from gradelake.operators.joins import join_lookup
from gradelake.scratch import IterationStore, materialize

log = logging.getLogger(__name__)

# Maximum distance of any parameter from its optimum. This bounds the error in the odds by 1.5%.
TOLERANCE = 0.015
MAX_ITERATIONS = 200
_MAX_STEP = 2
_ANDERSON_HISTORY_SIZE = 6
_BLOCK_BITS = 5
_MIN_TILES = 256
_RESPONSES_PER_SPLIT = 25_000
_RESPONSES_PER_TILE = 250_000
_RESPONSES_PER_TASK = 1_000_000
_HIGH_CURVATURE_THRESHOLD = 100
_NODE_KEYS = ["is_question", "id"]


def first_responses(answer_fact: DataFrame) -> DataFrame:
    """Return each student's first graded answer to each question, with ``correct`` as 1 or 0."""
    return (
        answer_fact.dropna(subset=["student_id", "question_id", "is_correct"])
        .groupBy("student_id", "question_id")
        .agg(F.min_by("is_correct", "answer_id").cast("int").alias("correct"))
    )


def fit_difficulty(responses: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Estimate ``difficulty_odds``, or ``exp(b)``, per question. Above 1 is harder than average."""
    responses = materialize(responses.select("student_id", "question_id", "correct"))
    num_responses = responses.count()
    parallelism = responses.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(parallelism, 1 + num_responses // _RESPONSES_PER_SPLIT),
        num_responses // _RESPONSES_PER_TASK,
    )
    with closing(_CoPartitioner(num_partitions)) as partitioner:
        tiled_responses = _with_tile(
            responses, max(_MIN_TILES, num_responses // _RESPONSES_PER_TILE)
        )
        question_params = _fit_parameters(
            partitioner.hold(tiled_responses, ["tile"]), partitioner, tolerance
        ).filter("is_question")
        count_exprs = ["responses AS students", "correct AS correct_students"]
        odds = question_params.selectExpr(
            "id AS question_id", *count_exprs, "exp(value) AS difficulty_odds"
        )
        return materialize(odds)


class _CoPartitioner:
    """Co-partitions and caches DataFrames so that they can be joined without a shuffle."""

    def __init__(self, num_partitions: int) -> None:
        self._partitions = num_partitions
        self._held: list[DataFrame] = []

    def divide(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return df.repartition(self._partitions, *keys)

    def hold(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        cached_df = self.divide(df, keys).sortWithinPartitions(*keys).persist()
        self._held.append(cached_df)
        # Spark only uses a cached DataFrame's partitioning and ordering once it is materialized.
        cached_df.count()
        return cached_df

    def close(self) -> None:
        for cached_df in self._held:
            cached_df.unpersist()


def _with_tile(responses: DataFrame, num_tiles: int) -> DataFrame:
    """Hash blocks of consecutive question ids into tiles, salting skewed blocks by student.

    Keeping an exam's questions in the same block replicates each student's ability to fewer tiles.
    """
    blocked_responses = responses.withColumn(
        "block", F.shiftright("question_id", _BLOCK_BITS)
    )
    num_splits = F.ceil(F.count("*") / _RESPONSES_PER_SPLIT).alias("parts")
    skewed_blocks = materialize(
        blocked_responses.groupBy("block").agg(num_splits).filter("parts > 1")
    )
    salt = F.pmod(F.xxhash64("student_id"), F.coalesce("parts", F.lit(1)))
    tile = F.pmod(F.xxhash64("block", salt), F.lit(num_tiles)).cast("int").alias("tile")
    joined_df = join_lookup(
        blocked_responses, skewed_blocks, ["block"], "left", spread_by=["student_id"]
    )
    return joined_df.select(*responses.columns, tile)


def _build_nodes(tiled_responses: DataFrame) -> DataFrame:
    """Return one node per student and per question, with its response counts and ``tiles``."""
    count_exprs = [F.count("*").alias("responses"), F.sum("correct").alias("correct")]
    tile_counts = union_all(
        tiled_responses.groupBy("tile", F.col(key).alias("id"))
        .agg(*count_exprs)
        .withColumn("is_question", F.lit(key == "question_id"))
        for key in ("student_id", "question_id")
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("responses", "correct")]
    return tile_counts.groupBy(*_NODE_KEYS).agg(
        F.collect_list("tile").alias("tiles"), *sum_exprs
    )


def _fit_parameters(
    tiled_responses: DataFrame, partitioner: _CoPartitioner, tolerance: float
) -> DataFrame:
    """Return the nodes from :func:`_build_nodes` with their fitted ``value``."""
    base_nodes = partitioner.hold(
        materialize(_build_nodes(tiled_responses)), _NODE_KEYS
    )
    nodes = _with_step_history(base_nodes, []).withColumn("value", F.lit(0.0))
    if base_nodes.isEmpty():
        return nodes
    store = IterationStore(keep=_ANDERSON_HISTORY_SIZE + 1)
    steps = []
    for iteration in range(1, MAX_ITERATIONS + 1):
        history_size = min(iteration, _ANDERSON_HISTORY_SIZE)
        observation = Observation()
        with_derivatives = nodes.join(
            _compute_derivatives(tiled_responses, nodes, partitioner).hint("merge"),
            _NODE_KEYS,
        )
        state = _with_newton_step(with_derivatives).observe(
            observation, *_iteration_metrics(history_size)
        )
        latest_step = state.selectExpr(
            *_NODE_KEYS, "gradients[0] AS gradient", "proposals[0] AS proposal"
        )
        saved_step = store.save(latest_step)
        metrics = observation.get
        log.info(
            "Iteration %d is within %.3g of the optimum.", iteration, metrics["error"]
        )
        if metrics["error"] <= tolerance:
            return nodes
        steps.insert(0, partitioner.hold(saved_step, _NODE_KEYS))
        if len(steps) > _ANDERSON_HISTORY_SIZE:
            steps.pop().unpersist()
        nodes = _with_step_history(base_nodes, steps).withColumn(
            "value", F.expr(_anderson_mixing_sql(metrics, history_size))
        )
    raise RuntimeError(f"The fit did not converge in {MAX_ITERATIONS} iterations.")


def _with_step_history(nodes: DataFrame, steps: Sequence[DataFrame]) -> DataFrame:
    """Add the ``gradients`` and ``proposals`` of earlier steps, in the order given."""
    joined_df = nodes
    for lag, step in enumerate(steps):
        renamed_step = step.toDF(*_NODE_KEYS, f"gradients_{lag}", f"proposals_{lag}")
        joined_df = joined_df.join(renamed_step.hint("merge"), _NODE_KEYS)
    history_cols = [
        F.array(*[f"{name}_{lag}" for lag in range(len(steps))])
        .cast("array<double>")
        .alias(name)
        for name in ("gradients", "proposals")
    ]
    return joined_df.select(*nodes.columns, *history_cols)


def _compute_derivatives(
    tiled_responses: DataFrame, nodes: DataFrame, partitioner: _CoPartitioner
) -> DataFrame:
    """Compute the unpenalized gradient (``slope``) and penalized Hessian diagonal (``curvature``)."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def compute_tile_derivatives(responses: pa.Table, parameters: pa.Table) -> pa.Table:
        parameters = parameters.sort_by([(name, "ascending") for name in _NODE_KEYS])
        is_question, ids, values = (
            parameters[name].to_numpy() for name in (*_NODE_KEYS, "value")
        )
        num_students = len(ids) - is_question.sum()
        student_idx = np.searchsorted(
            ids[:num_students], responses["student_id"].to_numpy()
        )
        question_idx = num_students + np.searchsorted(
            ids[num_students:], responses["question_id"].to_numpy()
        )
        p_correct = 1 / (1 + np.exp(values[question_idx] - values[student_idx]))
        residuals = p_correct - responses["correct"].to_numpy()
        node_idx = np.concatenate([student_idx, question_idx])
        gradient = np.bincount(node_idx, np.concatenate([residuals, -residuals]))
        hessian_diag = np.bincount(node_idx, np.tile(p_correct * (1 - p_correct), 2))
        return pa.table(
            [is_question, ids, gradient, hessian_diag],
            [*_NODE_KEYS, "slope", "curvature"],
        )

    tile_params = partitioner.divide(
        nodes.selectExpr("explode(tiles) AS tile", *_NODE_KEYS, "value"), ["tile"]
    )
    schema = (
        f"{nodes.select(*_NODE_KEYS).schema.toDDL()}, slope double, curvature double"
    )
    partial_sums = (
        tiled_responses.groupBy("tile")
        .cogroup(tile_params.groupBy("tile"))
        .applyInArrow(compute_tile_derivatives, schema)
    )
    sum_exprs = [
        F.sum("slope").alias("slope"),
        (F.sum("curvature") + 1).alias("curvature"),
    ]
    return (
        partitioner.divide(partial_sums, _NODE_KEYS)
        .groupBy(*_NODE_KEYS)
        .agg(*sum_exprs)
    )


def _with_newton_step(nodes: DataFrame) -> DataFrame:
    """Prepend the current gradient and the value after a clipped Newton step to the history."""
    step_sql = (
        f"greatest(-{_MAX_STEP}, least({_MAX_STEP}, (slope + value) / curvature))"
    )
    return nodes.selectExpr(
        *_NODE_KEYS,
        "value",
        "curvature",
        f"slice(array_prepend(gradients, slope + value), 1, {_ANDERSON_HISTORY_SIZE}) AS gradients",
        f"slice(array_prepend(proposals, value - {step_sql}), 1, {_ANDERSON_HISTORY_SIZE}) AS proposals",
    )


def _iteration_metrics(history_size: int) -> list[Column]:
    """Return the convergence and Anderson mixing metrics to observe while the state is written."""
    gram_exprs = [
        f"sum(gradients[{i}] * gradients[{j}] / curvature) AS product_{i}_{j}"
        for i, j in combinations_with_replacement(range(history_size), 2)
    ]
    mean_exprs = [f"avg(proposals[{i}]) AS mean_{i}" for i in range(history_size)]
    return [
        F.expr(sql)
        for sql in (f"{_error_bound_sql()} AS error", *gram_exprs, *mean_exprs)
    ]


def _error_bound_sql() -> str:
    """Build SQL for an upper bound on any parameter's distance from its optimum.

    The Hessian is the identity plus a graph Laplacian, so the largest absolute gradient is a bound.
    Used alone, it needs more iterations as the maximum response count per parameter grows. However,
    each gradient shifts any parameter by at most ``|gradient| / (0.8 * curvature)``, so terms with
    high curvature can be summed in that form. Halving the curvature allows for its change over a
    distance of 0.2.
    """
    abs_gradient = "abs(gradients[0])"
    is_high_curvature = f"curvature > {_HIGH_CURVATURE_THRESHOLD}"
    split_bound = f"max(if({is_high_curvature}, 0, {abs_gradient})) + sum(if({is_high_curvature}, 2 * {abs_gradient} / curvature, 0))"
    return f"least(max({abs_gradient}), if({split_bound} < 0.2, {split_bound}, NULL))"


def _anderson_mixing_sql(metrics: dict[str, float], history_size: int) -> str:
    """Build SQL that averages the proposals with weights minimizing the combined gradient norm.

    The result is centered to zero mean, as at the optimum; the likelihood is shift-invariant.
    """
    lags = range(history_size)
    gram = np.array(
        [[metrics[f"product_{min(i, j)}_{max(i, j)}"] for j in lags] for i in lags]
    )
    scale = np.sqrt(np.diag(gram))
    regularized_gram = gram / np.outer(scale, scale) + 1e-8 * np.eye(history_size)
    weights = np.linalg.solve(regularized_gram, 1 / scale) / scale
    weights /= weights.sum()
    mean = sum(weights[i] * metrics[f"mean_{i}"] for i in lags)
    return " + ".join(
        [*(f"{weights[i]:.17e} * proposals[{i}]" for i in lags), f"{-mean:.17e}"]
    )
