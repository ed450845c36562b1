"""Learn per-user routing weights from observed road choices.

At each junction of a trip's map-matched path, the road taken is treated as a choice among all outgoing roads.
A conditional logit model assigns lower probability to roads with a higher cost, measured in meters:

    road length * road type weight + turn cost + remaining distance to the destination

This is the link-based route choice model of Fosgerau et al., "A Link Based Network Route Choice Model with
Unrestricted Choice Set" (2013), with the rest of the route approximated by the straight-line distance. Comparing
whole routes would require sampled alternatives, which tend to be short and would bias the model towards detours.

A pooled model is fitted on all users first. Its weights are then used as the prior mean for each per-user fit.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from operator import add
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklore.functions.geo import Position, haversine_m, heading_change_deg
from tracklore.functions.turns import turn_direction
from tracklore.navigation.trips import completed, join_trip_columns
from tracklore.operators.batches import map_groups
from tracklore.operators.joins import choose_join_hint
from tracklore.operators.sequences import Sequences, oversized_group_condition
from tracklore.roads.matching import driven_paths
from tracklore.roads.network import build_directed_edges, edge_heading
from tracklore.roads.routing import MIN_ROAD_WEIGHT, ROAD_WEIGHTS, TURN_COSTS
from tracklore.schemas import GPS_TRACES, TRIPS
from tracklore.session import get_block_rows
from tracklore.sources.scratch import materialize
from tracklore.sources.store import TableStore

WEIGHT_COLUMNS = [*ROAD_WEIGHTS.values(), *TURN_COSTS.values()]

# For each weight: its feature column, its value for distance-only routing, and its prior stddev across users.
FEATURE_COLUMNS = [
    *(f"{kind}_m" for kind in ROAD_WEIGHTS),
    *(f"is_{kind}" for kind in TURN_COSTS),
]
NEUTRAL_WEIGHTS = np.array([1.0] * len(ROAD_WEIGHTS) + [0.0] * len(TURN_COSTS))
PRIOR_STDDEV = np.array([0.3] * len(ROAD_WEIGHTS) + [60.0, 60.0, 200.0])

# A cost increase of this many meters reduces a road's odds of being chosen by a factor of e.
LOGIT_SCALE_M = 100.0

# Convergence threshold on the step size, in prior standard deviations.
_TOLERANCE = 1e-7
# Length of the likelihood terms vector at a trial point: the loss, its gradient and its flattened Hessian.
_NUM_TERMS = 1 + len(WEIGHT_COLUMNS) + len(WEIGHT_COLUMNS) ** 2


def learn_weights_from_trips(store: TableStore, road_lines: DataFrame) -> DataFrame:
    """Learn weights from the stored trips and breadcrumbs. One-way flags are ignored because they may be stale."""
    choices = build_junction_choices(
        store.read(TRIPS), store.read(GPS_TRACES), road_lines.drop("one_way")
    )
    return learn_weights(materialize(choices.drop("trip_id")))


def build_junction_choices(
    trips: DataFrame, breadcrumbs: DataFrame, road_lines: DataFrame
) -> DataFrame:
    """Return one row per outgoing road at each junction of a completed trip. ``is_chosen`` flags the road taken.

    ``road_lines`` contains the segments with their road type.
    """
    trips = completed(trips)
    paths = materialize(driven_paths(join_trip_columns(breadcrumbs, trips), road_lines))
    destinations = paths.groupBy("trip_id").agg(
        F.max_by("to_junction", "path_index").alias("destination")
    )
    block_id = F.floor(F.col("path_index") / get_block_rows(paths.sparkSession))
    lag_columns = {"arrival": F.struct("part_no", edge_heading().alias("heading"))}
    junctions = (
        Sequences.of(paths, ["trip_id"], ["path_index"], block_id)
        .look_back(paths, lag_columns)
        .select(
            "trip_id",
            F.xxhash64("trip_id", "path_index").alias("choice"),
            "from_junction",
            F.col("edge_id").alias("taken"),
            F.when(
                F.col("arrival.part_no") == F.col("part_no"), F.col("arrival.heading")
            ).alias("arriving"),
        )
    )
    options = join_trip_columns(
        junctions.join(destinations, "trip_id"), trips, "user_id"
    ).join(build_directed_edges(road_lines), "from_junction")

    turn = turn_direction(heading_change_deg(F.col("arriving"), F.col("heading")))
    features = [
        F.when(F.col("road_type") == kind, F.col("length_m")) for kind in ROAD_WEIGHTS
    ]
    features += [F.when(turn == kind, 1.0) for kind in TURN_COSTS]
    return options.select(
        "user_id",
        "trip_id",
        "choice",
        (F.col("edge_id") == F.col("taken")).alias("is_chosen"),
        (
            F.col("length_m")
            + haversine_m(Position.of("to_junction"), Position.of("destination"))
        ).alias("distance_m"),
        *(
            feature.otherwise(0.0).alias(name)
            for name, feature in zip(FEATURE_COLUMNS, features)
        ),
    )


def learn_weights(choices: DataFrame) -> DataFrame:
    """Return each user's ``choice_count`` and fitted ``WEIGHT_COLUMNS``. ``choices`` is scanned multiple times.

    Only differences between road types are identifiable, so each user's road weights are shifted to a mean of 1.
    All weights are then clipped to the lower bounds required for routing.
    """
    pooled_weights = (
        _fit(choices.withColumn("user_id", F.lit("everyone")), NEUTRAL_WEIGHTS)
        .select(WEIGHT_COLUMNS)
        .first()
    )
    user_weights = _fit(
        choices, np.array(pooled_weights) if pooled_weights else NEUTRAL_WEIGHTS
    )
    mean_road_weight = reduce(add, map(F.col, ROAD_WEIGHTS.values())) / len(
        ROAD_WEIGHTS
    )
    clipped = {
        name: F.greatest(F.col(name) - mean_road_weight + 1, F.lit(MIN_ROAD_WEIGHT))
        for name in ROAD_WEIGHTS.values()
    }
    return user_weights.withColumns(
        clipped | {name: F.greatest(name, F.lit(0.0)) for name in TURN_COSTS.values()}
    )


def _fit(choices: DataFrame, prior: np.ndarray) -> DataFrame:
    """Fit per-user MAP weights under a Gaussian prior. The local and distributed fits take the same Newton steps."""
    options = choices.drop("trip_id")
    is_oversized = oversized_group_condition(choices, ["user_id"])
    shifts = _fit_local(
        options if is_oversized is None else options.where(~is_oversized), prior
    )
    if is_oversized is not None:
        shifts = shifts.union(_fit_distributed(options.where(is_oversized), prior))
    choice_counts = choices.groupBy("user_id").agg(
        F.count_if("is_chosen").alias("choice_count")
    )
    weights = (
        (F.col("shift")[i] * float(PRIOR_STDDEV[i]) + float(prior[i])).alias(name)
        for i, name in enumerate(WEIGHT_COLUMNS)
    )
    return choice_counts.join(shifts, "user_id").select(
        *choice_counts.columns, *weights
    )


def _fit_local(options: DataFrame, prior: np.ndarray) -> DataFrame:
    def fit_users(pdf: pd.DataFrame, group_offsets: np.ndarray) -> pd.DataFrame:
        results = []
        for user_pdf in (pdf.iloc[start:end] for start, end in pairwise(group_offsets)):
            state = _Descent.start()
            while not state.is_done():
                state = state.after(
                    _compute_likelihood_terms(user_pdf, prior, state.trial)
                )
            results.append((user_pdf["user_id"].iat[0], state.trial))
        return pd.DataFrame(results, columns=["user_id", "shift"])

    return map_groups(
        options,
        ["user_id"],
        ["choice"],
        fit_users,
        "user_id string, shift array<double>",
    )


def _fit_distributed(options: DataFrame, prior: np.ndarray) -> DataFrame:
    """Fit with one scan per Newton step, computing likelihood terms per batch and summing them per user.

    Each choice is materialized as one row with all of its options, so they are not reshuffled on every iteration.
    """
    choice_set = F.sort_array(
        F.collect_list(F.struct("is_chosen", "distance_m", *FEATURE_COLUMNS))
    ).alias("options")
    grouped = options.repartition("choice").groupBy("user_id", "choice").agg(choice_set)
    choices = materialize(
        grouped.sortWithinPartitions("user_id", "choice").drop("choice")
    )
    choice_counts = materialize(choices.groupBy("user_id").count())
    initial_state = {
        name: F.lit(np.array(value).tolist())
        for name, value in _Descent.start()._asdict().items()
    }
    states = choice_counts.withColumns(initial_state | {"is_done": F.lit(False)})
    join_hint = choose_join_hint(choice_counts)
    columns = states.columns
    schema = states.schema.toNullable()

    def compute_partial_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            user_codes = batch["user_id"].dictionary_encode().indices.to_numpy()
            for start, end in pairwise(
                [*np.flatnonzero(np.diff(user_codes, prepend=-1)), len(user_codes)]
            ):
                choice_sets = batch["options"][start:end]
                trial = batch["trial"][start].values.to_numpy()
                option_rows = pa.RecordBatch.from_struct_array(choice_sets.flatten())
                option_rows = option_rows.append_column(
                    "choice", choice_sets.value_parent_indices()
                ).to_pandas()
                terms = _compute_likelihood_terms(option_rows, prior, trial)
                yield pa.record_batch(
                    {"user_id": batch["user_id"].slice(start, 1), "terms": [terms]}
                )

    def update_states(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            updates = (
                (row, _Descent(row.best, row.loss, row.trial).after(row.terms))
                for row in pdf.itertuples()
            )
            yield pd.DataFrame(
                [
                    (row.user_id, row.count, *state, state.is_done())
                    for row, state in updates
                ],
                columns=columns,
            )

    while not (unconverged := states.where("NOT is_done")).isEmpty():
        choices_with_trial = choices.join(
            unconverged.select("user_id", "trial").hint(join_hint), "user_id"
        )
        partial_terms = choices_with_trial.mapInArrow(
            compute_partial_terms, "user_id string, terms array<double>"
        )
        user_terms = partial_terms.groupBy("user_id").agg(
            F.array(*(F.sum(F.col("terms")[i]) for i in range(_NUM_TERMS))).alias(
                "terms"
            )
        )
        updated_states = unconverged.join(user_terms, "user_id").mapInPandas(
            update_states, schema
        )
        states = materialize(updated_states.union(states.where("is_done")))
    return states.selectExpr("user_id", "trial AS shift")


def _compute_likelihood_terms(
    options: pd.DataFrame, prior: np.ndarray, shift: np.ndarray
) -> np.ndarray:
    """Return the negative log-likelihood, gradient and flattened Hessian as a vector of length ``_NUM_TERMS``.

    The terms are evaluated at ``prior + shift * PRIOR_STDDEV``. ``options`` must contain complete choice sets.
    """
    choice_codes = pd.factorize(options["choice"])[0]
    is_chosen = options["is_chosen"].to_numpy()
    features = options[FEATURE_COLUMNS].to_numpy(float)
    choice_offsets = np.flatnonzero(np.diff(choice_codes, prepend=-1))
    utility = (
        -(
            options["distance_m"].to_numpy()
            + features @ (prior + shift * PRIOR_STDDEV - NEUTRAL_WEIGHTS)
        )
        / LOGIT_SCALE_M
    )
    log_probs = utility - np.logaddexp.reduceat(utility, choice_offsets)[choice_codes]
    probs = np.exp(log_probs)[:, None]
    scaled_features = features * PRIOR_STDDEV / LOGIT_SCALE_M
    centered_features = (
        scaled_features
        - np.add.reduceat(scaled_features * probs, choice_offsets)[choice_codes]
    )
    hessian = centered_features.T @ (centered_features * probs)
    return np.concatenate(
        [
            [-log_probs[is_chosen].sum()],
            centered_features[is_chosen].sum(axis=0),
            hessian.ravel(),
        ]
    )


class _Descent(NamedTuple):
    """State of Newton's method with step halving: the ``best`` shift so far, its ``loss`` and the next ``trial``."""

    best: np.ndarray
    loss: float
    trial: np.ndarray

    @classmethod
    def start(cls) -> "_Descent":
        return cls(np.ones(len(WEIGHT_COLUMNS)), np.inf, np.zeros(len(WEIGHT_COLUMNS)))

    def is_done(self) -> bool:
        return np.abs(self.trial - self.best).max() <= _TOLERANCE

    def after(self, terms: np.ndarray) -> "_Descent":
        """Return the next state, given the terms of all choices at ``trial``. The prior penalty is added only here."""
        num_weights = len(WEIGHT_COLUMNS)
        loss = terms[0] + self.trial @ self.trial / 2
        if loss > self.loss * (1 + 1e-12):
            return self._replace(trial=(self.best + self.trial) / 2)
        gradient = terms[1 : num_weights + 1] + self.trial
        hessian = terms[num_weights + 1 :].reshape(num_weights, num_weights) + np.eye(
            num_weights
        )
        return self._replace(
            best=self.trial,
            loss=loss,
            trial=self.trial - np.linalg.solve(hessian, gradient),
        )
