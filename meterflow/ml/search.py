"""Resumable Bayesian hyperparameter search for boosted trees."""

import hashlib
import json
import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from posixpath import join

import numpy as np
from pyspark.sql import SparkSession

from meterflow.ml.settings import TreeSettings
from meterflow.ml.surrogate import select_next_candidate
from meterflow.ml.validation import CrossValidation
from meterflow.session import run_concurrently
from meterflow.sources.folders import list_names, read_text, write_text

log = logging.getLogger(__name__)

# Lower and upper bounds for each hyperparameter. Leaf regularization is omitted, as Spark's trees do not support it.
SEARCH_BOUNDS = {
    "num_leaves": (1000, 1280),
    "learning_rate": (0.05, 0.07),
    "bagging_fraction": (0.8, 1.0),
    "feature_fraction": (0.7, 0.9),
    "max_depth": (10, 11),
    "min_child_weight": (5, 50),
    "min_split_gain": (0.001, 0.1),
}
# Each guided trial picks the most promising of this many random candidates.
NUM_CANDIDATES = 5_000

_TREE_SIZE_PARAMS = ("num_leaves", "max_depth")


@dataclass(frozen=True)
class Trial:
    trial: int
    phase: str
    # The values actually used for the tuned hyperparameters.
    values: dict[str, float]
    max_rounds: int
    best_round: int
    rmse: float


@dataclass(frozen=True)
class SearchPlan:
    """The search space, and the number of initial random trials and subsequent guided trials."""

    bounds: Mapping[str, tuple[float, float]] = field(
        default_factory=lambda: SEARCH_BOUNDS
    )
    random_trials: int = 2
    guided_trials: int = 5
    seed: int = 2021

    def __post_init__(self) -> None:
        if self.random_trials < 1:
            raise ValueError(
                "guided trials need at least one random trial to start from"
            )

    def stages(self) -> list[list[int]]:
        """Group trial numbers into stages of concurrent trials: all random trials first, then one per guided trial."""
        trial_numbers = list(range(1, self.random_trials + self.guided_trials + 1))
        return [
            trial_numbers[: self.random_trials],
            *([trial_no] for trial_no in trial_numbers[self.random_trials :]),
        ]

    def phase(self, trial_no: int) -> str:
        return "random" if trial_no <= self.random_trials else "guided"

    def propose(self, trial_no: int, history: Sequence[Trial]) -> dict[str, float]:
        """Propose a trial's hyperparameters. They depend only on the seed and history, so resuming is deterministic."""
        rng = np.random.default_rng([self.seed, trial_no])
        low, high = np.array(list(self.bounds.values()), dtype=float).T
        num_candidates = 1 if self.phase(trial_no) == "random" else NUM_CANDIDATES
        candidates = [
            self._settings(values)
            for values in low + rng.random((num_candidates, len(low))) * (high - low)
        ]
        selected_idx = 0
        if self.phase(trial_no) == "guided":
            observed = self.as_points(
                [TreeSettings(**trial.values) for trial in history]
            )
            selected_idx = select_next_candidate(
                observed,
                np.array([trial.rmse for trial in history]),
                self.as_points(candidates),
            )
        return {name: getattr(candidates[selected_idx], name) for name in self.bounds}

    def as_points(self, settings: Sequence[TreeSettings]) -> np.ndarray:
        """Normalize settings to the unit cube, reducing ``num_leaves`` and ``max_depth`` to the depth the learner uses."""
        names = [
            "depth",
            *(name for name in self.bounds if name not in _TREE_SIZE_PARAMS),
        ]
        bound_settings = map(self._settings, zip(*self.bounds.values()))
        values = np.array(
            [
                [getattr(config, name) for name in names]
                for config in (*bound_settings, *settings)
            ],
            dtype=float,
        )
        low, high = values[:2]
        return (values[2:] - low) / np.where(high > low, high - low, 1.0)

    def _settings(self, values: Sequence[float]) -> TreeSettings:
        return TreeSettings().with_proposal(dict(zip(self.bounds, values)))


class TrialLog:
    """Persists the completed trials of one search, with one JSON file per trial."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        saved_trials = [
            Trial(**json.loads(read_text(spark, join(folder, name))))
            for name in list_names(spark, folder)
        ]
        self._trials = {trial.trial: trial for trial in saved_trials}

    def __contains__(self, trial_no: int) -> bool:
        return trial_no in self._trials

    def trials(self) -> list[Trial]:
        return [self._trials[trial_no] for trial_no in sorted(self._trials)]

    def add(self, trial: Trial) -> None:
        write_text(
            self._spark,
            join(self._folder, f"trial-{trial.trial:04d}.json"),
            json.dumps(asdict(trial)),
        )
        self._trials[trial.trial] = trial
        log.info(
            "trial %d with up to %d trees scored %.5f",
            trial.trial,
            trial.max_rounds,
            trial.rmse,
        )


def search(
    validation: CrossValidation,
    budgets: Sequence[int],
    log_dir: str,
    plan: SearchPlan = SearchPlan(),
) -> dict[int, list[Trial]]:
    """Run one search per budget (maximum number of trees) and return the trials keyed by budget.

    Trials already logged in ``log_dir`` for the same data, plan and budget are skipped. The searches run in
    lockstep: when several propose the same hyperparameters, a single fit at the largest budget scores them all.
    """
    spark = validation.rows.sparkSession
    search_id = hashlib.sha256(
        f"{validation.fingerprint()} {plan}".encode()
    ).hexdigest()[:16]
    logs = {
        budget: TrialLog(
            spark, join(log_dir, f"search={search_id}", f"budget={budget}")
        )
        for budget in budgets
    }

    def run_trial(trial_no, params, trial_budgets):
        curves = validation.curves(
            TreeSettings(max_rounds=max(trial_budgets), **params)
        )
        for budget in trial_budgets:
            truncated = curves.within(budget)
            logs[budget].add(
                Trial(
                    trial_no,
                    plan.phase(trial_no),
                    params,
                    budget,
                    truncated.best_round,
                    truncated.rmse,
                )
            )

    for trial_numbers in plan.stages():
        proposals = defaultdict(list)
        for budget, trial_log in logs.items():
            for trial_no in trial_numbers:
                if trial_no not in trial_log:
                    proposals[
                        trial_no,
                        tuple(plan.propose(trial_no, trial_log.trials()).items()),
                    ].append(budget)
        run_concurrently(
            spark,
            [
                partial(run_trial, trial_no, dict(params), trial_budgets)
                for (trial_no, params), trial_budgets in proposals.items()
            ],
        )
    return {budget: trial_log.trials() for budget, trial_log in logs.items()}


def best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the lowest RMSE, breaking ties by the earliest trial."""
    return min(trials, key=lambda trial: (trial.rmse, trial.trial))
