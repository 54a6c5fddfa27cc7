"""Gradient-boosted tree hyperparameters and per-job training budgets."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.regression import GBTRegressor

log = logging.getLogger(__name__)

# Limits the number of candidate split thresholds per feature in a single fit.
MAX_BINS = 64
MIN_LEAF_ROWS = 20
# A trial's patience is a fifth of its budget, so early stopping needs at least this many rounds.
MIN_TRIAL_ROUNDS = 5
COARSE_DEPTH = 5

_SPARK_MAX_DEPTH = 30
_MIN_FRACTION = 1e-6


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for squared-error boosting, using names common to gradient-boosting libraries.

    Training stops after ``patience`` rounds with no improvement in validation error; 0 disables early stopping.
    Spark gives the first tree full weight and applies the learning rate only to later trees. It has no leaf
    regularization, so ``lambda_l1`` and ``lambda_l2`` are stored but not applied.
    """

    num_leaves: int = 31
    learning_rate: float = 0.1
    max_rounds: int = 100
    patience: int = 0
    max_depth: int = _SPARK_MAX_DEPTH
    feature_fraction: float = 1.0
    bagging_fraction: float = 1.0
    min_child_weight: float = 0.0
    min_split_gain: float = 0.0
    lambda_l1: float = 0.0
    lambda_l2: float = 0.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.max_rounds < 1 or self.num_leaves < 1:
            raise ValueError("a model needs at least one round and one leaf")

    def with_proposal(self, proposal: Mapping[str, float]) -> "TreeSettings":
        """Apply proposed values to a copy: round integers half to even, clip fractions to [0, 1] and penalties at 0."""
        overrides = {}
        for name, value in proposal.items():
            if name in ("num_leaves", "max_depth"):
                overrides[name] = round(value)
            elif name in ("feature_fraction", "bagging_fraction"):
                overrides[name] = min(max(float(value), 0.0), 1.0)
            else:
                overrides[name] = max(float(value), 0.0)
        return replace(self, **overrides)

    @property
    def depth(self) -> int:
        """The smallest depth that fits ``num_leaves``, capped at ``max_depth``, since Spark grows trees level-wise."""
        return min(self.max_depth, math.ceil(math.log2(self.num_leaves)))

    @property
    def first_depth(self) -> int:
        """The first tree's depth, capped if later trees can refine it, since a deep tree at full weight overfits."""
        can_refine = self.max_rounds * self.learning_rate >= 2
        return min(self.depth, COARSE_DEPTH) if can_refine else self.depth

    def regressor(self, num_trees: int, row_count: int) -> GBTRegressor:
        """Build the Spark estimator for ``row_count`` rows weighted by the ``weight`` column."""
        min_leaf_rows = max(MIN_LEAF_ROWS, self.min_child_weight)
        feature_fraction = max(self.feature_fraction, _MIN_FRACTION)
        can_split = 2 * min_leaf_rows < row_count
        return GBTRegressor(
            weightCol="weight",
            lossType="squared",
            maxIter=num_trees,
            maxDepth=self.depth if can_split else 0,
            maxBins=MAX_BINS,
            # Spark fits each tree to twice the residual.
            stepSize=self.learning_rate / 2,
            featureSubsetStrategy=(
                f"{feature_fraction:f}" if feature_fraction < 1 else "all"
            ),
            subsamplingRate=max(self.bagging_fraction, _MIN_FRACTION),
            minWeightFractionPerNode=min_leaf_rows / row_count if can_split else 0.0,
            # Spark normalizes gain by the node's row count, so this threshold is exact at the root and looser below it.
            minInfoGain=self.min_split_gain / row_count,
            seed=self.seed,
        )


@dataclass(frozen=True)
class Effort:
    """Training budgets for each job. A warning is logged whenever a job's budget is below ``FULL``."""

    ensemble: TreeSettings
    baseline: TreeSettings
    # Trees per fold in one cross-validated trial.
    search_rounds: int
    # Fraction of each nominal tree budget that the tuning job actually trains.
    budget_scale: float

    def for_ensemble(self) -> TreeSettings:
        return _log_settings("ensemble", self.ensemble, FULL.ensemble)

    def for_baseline(self) -> TreeSettings:
        return _log_settings("baseline", self.baseline, FULL.baseline)

    def for_trial(self) -> int:
        return _trial_rounds(self.search_rounds, FULL.search_rounds)

    def for_budgets(self, budgets: Sequence[int]) -> dict[int, int]:
        return {
            budget: _trial_rounds(round(budget * self.budget_scale), budget)
            for budget in budgets
        }

    def with_limits(
        self,
        rounds: int | None = None,
        leaves: int | None = None,
        patience: int | None = None,
    ) -> "Effort":
        """Return a copy with the given training limits overridden. Tuning budgets are scaled proportionally."""
        limits = {"max_rounds": rounds, "num_leaves": leaves}
        overrides = {name: value for name, value in limits.items() if value is not None}
        return Effort(
            ensemble=replace(
                self.ensemble,
                **overrides,
                patience=self.ensemble.patience if patience is None else patience,
            ),
            baseline=replace(self.baseline, **overrides),
            search_rounds=rounds or self.search_rounds,
            budget_scale=rounds / FULL.search_rounds if rounds else self.budget_scale,
        )


FULL = Effort(
    ensemble=TreeSettings(
        num_leaves=1280,
        learning_rate=0.05,
        feature_fraction=0.85,
        lambda_l2=2.0,
        max_rounds=1000,
        patience=50,
    ),
    baseline=TreeSettings(num_leaves=31, learning_rate=0.1, max_rounds=100),
    search_rounds=1000,
    budget_scale=1.0,
)

# Uses fewer, smaller trees on the same data to train usable models in seconds instead of hours.
QUICK = Effort(
    ensemble=replace(FULL.ensemble, num_leaves=256, max_rounds=5, patience=2),
    baseline=replace(FULL.baseline, max_rounds=10),
    search_rounds=5,
    budget_scale=0.006,
)


def _log_settings(
    model_name: str, settings: TreeSettings, full: TreeSettings
) -> TreeSettings:
    limits = {
        name: (getattr(settings, name), getattr(full, name))
        for name in ("max_rounds", "num_leaves", "patience")
    }
    if reduced := [
        f"{name} {used} instead of {nominal}"
        for name, (used, nominal) in limits.items()
        if used < nominal
    ]:
        log.warning("the %s is cut short: %s", model_name, ", ".join(reduced))
    return settings


def _trial_rounds(rounds: int, full_rounds: int) -> int:
    if rounds < MIN_TRIAL_ROUNDS:
        raise ValueError(
            f"a trial needs at least {MIN_TRIAL_ROUNDS} rounds, not {rounds}"
        )
    if rounds < full_rounds:
        log.warning(
            "trials are cut short: max_rounds %d instead of %d", rounds, full_rounds
        )
    return rounds
