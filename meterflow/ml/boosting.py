"""Gradient boosting on top of Spark's ``GBTRegressor``, adding patience-based early stopping and warm starts."""

import json
import logging
import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from posixpath import join
from statistics import fmean

from py4j.java_gateway import JavaObject
from pyspark.ml import Estimator, Model
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit

from meterflow.ml.capacity import room_for
from meterflow.ml.encoding import (
    NOMINAL_CARDINALITIES,
    SLOT_PREDICTORS,
    Encoding,
    fit_encoding,
)
from meterflow.ml.settings import TreeSettings
from meterflow.operators.grouping import task_count
from meterflow.operators.joins import sample_keys
from meterflow.operators.lots import COPIES, Lots
from meterflow.operators.reshape import repartition_across_cores
from meterflow.schemas import SERIES_KEY
from meterflow.session import cached, run_concurrently, release_shuffles
from meterflow.sources.folders import (
    ScratchFolder,
    list_names,
    read_text,
    get_shared_root,
    write_text,
)
from meterflow.sources.tables import read_by_file

log = logging.getLogger(__name__)

# Every task shuffles one histogram per tree node (tens of MB for a deep tree), so small tasks add more overhead than
# they save. Once every core has a task, increase the task size rather than the task count, as far as memory allows.
MIN_TASK_ROWS = 100_000
MAX_TASK_ROWS = 2_000_000
# Larger encoded datasets are read from files instead of cached, leaving memory for the learner's internal copy.
MAX_CACHED_ROWS = 1_000_000

# Errors are evaluated after each block of trees. A block ends at every multiple of REPORT_ROUNDS, and otherwise at
# the earliest round where training could stop, unless that would make it shorter than MIN_BLOCK_ROUNDS.
REPORT_ROUNDS = 25
MIN_BLOCK_ROUNDS = 5

# A JVM decision tree and its weight in the ensemble.
WeightedTree = tuple[JavaObject, float]


class BoostedTreesModel(Model):
    """A fitted tree ensemble and the feature encoding it was trained with.

    ``transform`` adds a ``prediction`` column, on the label's scale, to any DataFrame with the predictor columns.
    """

    def __init__(self, trees: GBTRegressionModel, encoding: Encoding):
        super().__init__()
        self.trees, self.encoding = trees, encoding

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.predict(dataset)

    def predict(self, rows: DataFrame, sample: DataFrame | None = None) -> DataFrame:
        """Like ``transform``. Pass a ``sample`` of the category keys for ``skew_join`` if ``rows`` is costly to compute."""
        encoded_df = self.encoding.describe(rows, sample).withColumn(
            "features", self.encoding.features(0)
        )
        return self.trees.transform(encoded_df).select(*rows.columns, "prediction")

    def save(self, path: str) -> None:
        self.trees.write().save(join(path, "trees"))
        self.encoding.save(join(path, "encoding"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedTreesModel":
        return cls(
            GBTRegressionModel.load(join(path, "trees")),
            Encoding.load(spark, join(path, "encoding")),
        )


class BoostedTrees(Estimator):
    """Fits ``max_rounds`` trees to the ``label`` column. The input is scanned several times, so materialize it first."""

    def __init__(self, settings: TreeSettings):
        super().__init__()
        self.settings = settings

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        # One reservation covers encoding and training, so a fit holds no stored data while waiting for capacity.
        with room_for(dataset.sparkSession, dataset.count()), Examples(
            dataset
        ) as examples:
            row_count = examples.encoding.summaries[0].row_count
            trees = self.settings.regressor(self.settings.max_rounds, row_count).fit(
                examples.of(0)
            )
            return BoostedTreesModel(trees, examples.encoding)


class Examples:
    """Labelled rows, encoded for all fold models at once and materialized until the context exits.

    Partitioning and row order depend only on the data. Spark samples by position within a partition, so this makes
    seeded fits reproducible. Duplicates collapse into one row with a ``weight``, so they add no training cost.

    Even datasets small enough to cache are written out first to truncate their lineage. A cached DataFrame keeps its
    plan, so Spark would otherwise ship the encoding's joins and expressions with the tasks of every tree level.
    """

    def __init__(self, rows: DataFrame, folds: int = 0):
        self.spark = rows.sparkSession
        row_count = rows.count()
        self._scratch = ScratchFolder(
            self.spark, join(get_shared_root(self.spark), "meterflow")
        )
        with_fold_df = rows if folds else rows.withColumn("fold", lit(-1))
        encode = _encode_to_cache if row_count <= MAX_CACHED_ROWS else _encode_to_files
        try:
            with room_for(self.spark, row_count):
                self.encoding, self._rows = encode(
                    with_fold_df, folds, self._scratch.path
                )
        finally:
            self._scratch.remove_on_exit()

        baseline = get(
            lit([summary.mean_label for summary in self.encoding.summaries]), "fold"
        )
        baseline_sse = F.sum(col("weight") * (col("label") - baseline) ** 2)
        fold_stats = (
            self._rows.groupBy("fold")
            .agg(F.count("*"), F.sum("weight"), baseline_sse)
            .collect()
        )
        self._distinct = {
            fold: distinct_count for fold, distinct_count, _, _ in fold_stats
        }
        self.fold_sizes = {fold: size for fold, _, size, _ in fold_stats}
        # Baseline RMSE per fold, from always predicting the mean label of the other folds.
        self.constant_rmse = {
            fold: math.sqrt((sse or 0) / size) for fold, _, size, sse in fold_stats
        }
        if len(fold_stats) < folds:
            self.__exit__()
            raise ValueError(f"too few rows for {folds} folds: one of them is empty")

    def __enter__(self) -> "Examples":
        return self

    def __exit__(self, *exc_info) -> None:
        self._rows.unpersist()
        self._scratch.remove()

    def of(self, model_idx: int) -> DataFrame:
        """Return all rows encoded for one model, with ``features``, ``label``, ``weight`` and a ``held_out`` flag."""
        # Spark rejects a categorical feature with more categories than rows. With so few rows, numeric splits suffice.
        train_count = sum(
            count for fold, count in self._distinct.items() if fold != model_idx
        )
        nominal = [
            {"idx": slot, "num_vals": size}
            for slot, size in enumerate(NOMINAL_CARDINALITIES.values())
            if size <= train_count
        ]
        metadata = {
            "ml_attr": {
                "num_attrs": len(SLOT_PREDICTORS),
                "attrs": {"nominal": nominal},
            }
        }
        features = self.encoding.features(model_idx).alias(
            "features", metadata=metadata if nominal else {}
        )
        return self._rows.select(
            features, "label", "weight", (col("fold") == model_idx).alias("held_out")
        )


def _encode_to_cache(
    rows: DataFrame, folds: int, path: str
) -> tuple[Encoding, DataFrame]:
    encoding = fit_encoding(rows, folds)
    columns = ["label", "fold", *encoding.columns]
    encoded_df = encoding.describe(
        repartition_across_cores(rows), sample_keys(rows), held_out=True
    ).select(*columns)
    encoded_df.write.parquet(path)
    stored_df = rows.sparkSession.read.schema(encoded_df.schema).parquet(path)
    weighted_df = stored_df.groupBy(*columns).agg(F.count("*").alias("weight"))
    num_tasks = max(math.ceil(encoding.summaries[0].row_count / MIN_TASK_ROWS), 2)
    return (
        encoding,
        weighted_df.coalesce(num_tasks).sortWithinPartitions(*columns).persist(),
    )


def _encode_to_files(
    rows: DataFrame, folds: int, path: str
) -> tuple[Encoding, DataFrame]:
    """Encode rows to Parquet, reusing the partitioning of the building profile join to avoid shuffling encoded rows."""
    spark = rows.sparkSession
    release_shuffles(spark)
    encoding, lots = run_concurrently(
        spark, [partial(fit_encoding, rows, folds), partial(Lots.of, rows, SERIES_KEY)]
    )
    release_shuffles(spark)
    columns = ["fold", *encoding.columns, "label", "weight"]
    num_tasks = task_count(spark, encoding.summaries[0].row_count, MAX_TASK_ROWS)

    def write_batch(batch_df, batch_lots):
        encoded_df = encoding.describe(
            batch_df, held_out=True, lots=batch_lots
        ).withColumn("weight", col(COPIES))
        # Sort by series: its rows compress well together and follow similar paths through a tree.
        sorted_df = encoded_df.sortWithinPartitions(*SERIES_KEY, *columns).select(
            *columns
        )
        # Effect values rarely repeat, so dictionary encoding only wastes time and space.
        writer = sorted_df.write.option("maxRecordsPerFile", MAX_TASK_ROWS).option(
            "parquet.enable.dictionary", False
        )
        writer.parquet(path, "append", compression="zstd")
        return sorted_df.schema

    # Encoding for several models produces wide rows. In that case a third of the buckets is written last, so only
    # their shuffle files are on disk alongside the full table. Every tree level waits for its largest task, so
    # each task gets the same number of similarly sized files.
    for batch in lots.in_shares(rows, (2, 1) if folds else (1,), num_tasks):
        schema = write_batch(*batch)
        release_shuffles(spark)
    return encoding, read_by_file(spark, path, schema).coalesce(num_tasks)


@dataclass(frozen=True)
class TreeBlock:
    """Consecutive trees of a model, with the training and validation RMSE after each tree."""

    trees: list[WeightedTree]
    train_curve: list[float]
    validation_curve: list[float]


class CheckpointStore:
    """Checkpoints each block of trees so that a training run can be monitored and resumed after an interruption.

    ``errors/fold=<n>`` has one JSON line per round. A block's metrics file is written last and points to its trees.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def blocks(self, fold: int) -> list[TreeBlock]:
        saved_blocks = []
        for name in list_names(self._spark, self._errors(fold)):
            records = list(
                map(
                    json.loads,
                    read_text(self._spark, join(self._errors(fold), name)).splitlines(),
                )
            )
            trees = _get_weighted_trees(
                GBTRegressionModel.load(
                    join(self._folder, records[0]["trees"])
                )._java_obj
            )
            curves = (
                [record[metric] for record in records]
                for metric in ("train_rmse", "validation_rmse")
            )
            saved_blocks.append(TreeBlock(trees, *curves))
        return saved_blocks

    def add(self, fold: int, first_round: int, block: TreeBlock) -> None:
        trees_path = join("trees", uuid.uuid4().hex)
        build_gbt_model(self._spark, block.trees).write().save(
            join(self._folder, trees_path)
        )
        lines = [
            json.dumps(
                {
                    "round_no": round_no,
                    "train_rmse": train,
                    "validation_rmse": validation,
                    "trees": trees_path,
                }
            )
            for round_no, (train, validation) in enumerate(
                zip(block.train_curve, block.validation_curve), first_round
            )
        ]
        write_text(
            self._spark,
            join(self._errors(fold), f"from-{first_round:06d}.json"),
            "\n".join(lines),
        )

    def _errors(self, fold: int) -> str:
        return join(self._folder, "errors", f"fold={fold}")


class Booster:
    """Incrementally trains one fold's model. Given a store, it resumes from saved blocks and checkpoints new ones.

    Set ``scores_training`` to False to skip computing the training RMSE, which leaves ``train_curve`` empty.
    """

    def __init__(
        self,
        examples: Examples,
        fold: int,
        settings: TreeSettings,
        store: CheckpointStore | None = None,
        scores_training: bool = True,
    ):
        self.spark = examples.spark
        self._fold = fold
        self._settings = settings
        self._store = store
        # Checkpoints require both curves.
        self._scores_training = scores_training or store is not None
        self._rows = examples.of(fold)
        self._row_count = examples.encoding.summaries[fold].row_count
        # The wrapper keeps the JVM object alive, but fitting through it would round-trip every param for each tree.
        self._wrapper = settings.regressor(1, self._row_count)
        self._regressor = self._wrapper._to_java()
        self.trees = []
        self.train_curve = []
        self.validation_curve = []
        for block in store.blocks(fold) if store else ():
            self._append(block)

    def grow(self, count: int) -> None:
        """Train a block of ``count`` more trees and log the resulting RMSE."""
        with room_for(self.spark, self._row_count):
            if self.trees:
                with cached(self._residuals(self._rows, self.trees)) as residuals_df:
                    block = self._measured(
                        self._continued(residuals_df.filter("NOT held_out"), count),
                        residuals_df,
                    )
            else:
                block = self._measured(
                    self._started(self._rows.filter("NOT held_out"), count), self._rows
                )
        if self._store:
            self._store.add(self._fold, len(self.trees) + 1, block)
        self._append(block)
        curves = {"training": self.train_curve, "validation": self.validation_curve}
        rmse_summary = ", ".join(
            f"{curve[-1]:.5f} in {split}" for split, curve in curves.items() if curve
        )
        log.info(
            "fold %d, round %d: RMSE %s", self._fold, len(self.trees), rmse_summary
        )

    def _started(self, rows: DataFrame, count: int) -> list[WeightedTree]:
        max_depth = self._regressor.getMaxDepth()
        if max_depth <= self._settings.first_depth:
            return self._fit(rows, count, 0)
        self._regressor.setMaxDepth(self._settings.first_depth)
        initial_trees = self._fit(rows, 1, 0)
        self._regressor.setMaxDepth(max_depth)
        return self._continued(rows, count, initial_trees)

    def _continued(
        self,
        residuals_df: DataFrame,
        count: int,
        initial_trees: Sequence[WeightedTree] = (),
    ) -> list[WeightedTree]:
        """Fit one tree at a time, since Spark gives a fit's first tree full weight and fits the rest to its residuals."""
        trees = list(initial_trees)
        for tree_idx in range(
            len(self.trees) + len(initial_trees), len(self.trees) + count
        ):
            # Fit to twice the residual, as Spark does for every tree after the first.
            ((tree, _),) = self._fit(
                self._residuals(residuals_df, trees, factor=2), 1, tree_idx
            )
            trees.append((tree, self._regressor.getStepSize()))
        return trees

    def _fit(self, rows: DataFrame, count: int, seed_offset: int) -> list[WeightedTree]:
        return _get_weighted_trees(
            self._regressor.setMaxIter(count)
            .setSeed(self._settings.seed + seed_offset)
            .fit(rows._jdf)
        )

    def _residuals(
        self, rows: DataFrame, trees: Sequence[WeightedTree], factor: int = 1
    ) -> DataFrame:
        if trees:
            rows = DataFrame(
                _build_jvm_model(self.spark, trees).transform(rows._jdf), self.spark
            )
        residual_sql = "label - prediction" if trees else "label"
        return rows.selectExpr(
            "features", f"{factor} * ({residual_sql}) AS label", "weight", "held_out"
        )

    def _measured(self, trees: list[WeightedTree], rows: DataFrame) -> TreeBlock:
        """Evaluate the RMSE after each tree, with one pass each over the training and validation splits.

        Only large datasets justify planning a combined pass or, without bagging, deriving training RMSE from node stats.
        """
        if self._row_count > MAX_CACHED_ROWS:
            if self._scores_training and self._settings.bagging_fraction < 1:
                return TreeBlock(trees, *_error_curves(trees, rows))
            train_curve = (
                _rmse_curve_from_node_stats(trees, starts_model=not self.trees)
                if self._scores_training
                else []
            )
            return TreeBlock(
                trees, train_curve, _error_curves(trees, rows.filter("held_out"))[1]
            )
        model = _build_jvm_model(self.spark, trees)

        def evaluate(condition):
            return [
                math.sqrt(mse)
                for mse in model.evaluateEachIteration(
                    rows.filter(condition)._jdf, "squared"
                )
            ]

        return TreeBlock(
            trees,
            evaluate("NOT held_out") if self._scores_training else [],
            evaluate("held_out"),
        )

    def _append(self, block: TreeBlock) -> None:
        self.trees += block.trees
        self.train_curve += block.train_curve
        self.validation_curve += block.validation_curve


@dataclass(frozen=True)
class Stop:
    """Early stopping result: the last and best rounds of a learning curve, both as tree counts."""

    last: int
    best: int
    is_early: bool

    @classmethod
    def of(cls, errors: Sequence[float], patience: int) -> "Stop":
        """Stop after ``patience`` rounds without a strict improvement, or otherwise at the end of the curve."""
        best_round = 1
        for round_no, error in enumerate(errors, start=1):
            if error < errors[best_round - 1]:
                best_round = round_no
            if patience and round_no - best_round == patience:
                return cls(round_no, best_round, is_early=True)
        return cls(len(errors), best_round, is_early=False)


def boost_with_early_stopping(
    boosters: Sequence[Booster], settings: TreeSettings
) -> Stop:
    """Train the boosters concurrently, block by block, until their mean validation error stops improving.

    No tree is trained twice, and fewer than ``MIN_BLOCK_ROUNDS`` trees are trained past the stopping round.
    """
    while True:
        stop = Stop.of(
            mean_curve([booster.validation_curve for booster in boosters]),
            settings.patience,
        )
        if stop.is_early or stop.last >= settings.max_rounds:
            return stop
        earliest_stop = stop.best + (settings.patience or settings.max_rounds)
        next_report = (stop.last // REPORT_ROUNDS + 1) * REPORT_ROUNDS
        block_end = min(
            max(earliest_stop, stop.last + MIN_BLOCK_ROUNDS),
            next_report,
            settings.max_rounds,
        )
        run_concurrently(
            boosters[0].spark,
            [partial(booster.grow, block_end - stop.last) for booster in boosters],
        )


def mean_curve(curves: Sequence[Sequence[float]]) -> list[float]:
    return [fmean(errors) for errors in zip(*curves)]


def _error_curves(
    trees: Sequence[WeightedTree], rows: DataFrame
) -> tuple[list[float], list[float]]:
    """Compute the training and validation RMSE after each tree in a single aggregation.

    Spark's built-in evaluation spends more time validating and converting each row than scoring it.
    """
    scored_jdf = rows._jdf
    prediction_sql = "0D"
    error_exprs = []
    for tree_idx, (tree, weight) in enumerate(trees):
        scored_jdf = tree.transform(scored_jdf).withColumnRenamed(
            tree.getPredictionCol(), f"_tree_{tree_idx}"
        )
        prediction_sql += f" + _tree_{tree_idx} * {weight!r}D"
        error_exprs.append(f"label - ({prediction_sql}) AS _error_{tree_idx}")
    errors_df = DataFrame(scored_jdf, rows.sparkSession).selectExpr(
        "held_out", "weight", *error_exprs
    )
    rmse_exprs = [
        expr(f"sqrt(sum({error} * {error} * weight) / sum(weight))")
        for error in errors_df.columns[2:]
    ]
    curves = {
        held_out: curve
        for held_out, *curve in errors_df.groupBy("held_out").agg(*rmse_exprs).collect()
    }
    return curves.get(False, []), curves[True]


def _rmse_curve_from_node_stats(
    trees: Sequence[WeightedTree], starts_model: bool
) -> list[float]:
    """Derive the training RMSE after each tree from node statistics. All trees must be trained on the same rows.

    Each root holds the sum of squared residuals after the previous tree. The last tree's is derived from its leaves.
    """
    roots = [tree.rootNode() for tree, _ in trees]
    weights, _, sum_squares = zip(*(root.impurityStats().stats() for root in roots))
    # Every tree except a model's first is fitted to twice the residual.
    factor = 1 if starts_model and len(trees) == 1 else 2
    rate = factor * trees[-1][1]
    final_sse = (
        max(sum_squares[-1] - rate * (2 - rate) * _sum_squared_outputs(roots[-1]), 0)
        / factor**2
    )
    return [
        math.sqrt(sse / weights[0])
        for sse in (*(scaled_sse / 4 for scaled_sse in sum_squares[1:]), final_sse)
    ]


def _sum_squared_outputs(node: JavaObject) -> float:
    """Return the weighted sum of a tree's squared predictions over the training rows that reached ``node``."""
    if node.numDescendants():
        return _sum_squared_outputs(node.leftChild()) + _sum_squared_outputs(
            node.rightChild()
        )
    return node.impurityStats().count() * node.prediction() ** 2


def _get_weighted_trees(model: JavaObject) -> list[WeightedTree]:
    return list(zip(model.trees(), model.treeWeights()))


def build_gbt_model(
    spark: SparkSession, weighted: Sequence[WeightedTree]
) -> GBTRegressionModel:
    return GBTRegressionModel(_build_jvm_model(spark, weighted))


def _build_jvm_model(
    spark: SparkSession, weighted: Sequence[WeightedTree]
) -> JavaObject:
    """Build a JVM GBT model from weighted trees. PySpark does not expose this constructor."""
    tree_class, model_class = (
        getattr(spark._jvm, f"org.apache.spark.ml.regression.{name}RegressionModel")
        for name in ("DecisionTree", "GBT")
    )
    new_array = spark.sparkContext._gateway.new_array
    trees = new_array(tree_class, len(weighted))
    weights = new_array(spark._jvm.double, len(weighted))
    for tree_idx, (tree, weight) in enumerate(weighted):
        trees[tree_idx], weights[tree_idx] = tree, weight
    model = model_class(
        f"boosted_{uuid.uuid4().hex}", trees, weights, len(SLOT_PREDICTORS)
    )
    return model.set(model.weightCol(), "weight")
