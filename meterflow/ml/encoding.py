"""Target encoding and imputation that turn the eleven predictors into a feature vector for Spark's tree models.

Spark's trees reject missing values and keep one bin per category value in every node, which rules out categories
whose cardinality grows with the data. Each value of such a category is instead target-encoded with a *profile*: a
level (intercept) and a slope for each of a few daily, weekly and temperature *trends*. The feature is the profile's
prediction for the row. Profiles are lookup tables that are joined to the rows and never collected to the driver,
so every value gets one regardless of cardinality.

- A meter type's profile is fitted relative to the global fit. Site, primary use and building profiles are fitted
  per meter type, relative to that type's profile. Each feature therefore represents a single predictor.
- Profiles are shrunk towards zero, more strongly for values with less data.
- Training rows are split into encoding folds, and each row gets an out-of-fold profile. This prevents its label
  from leaking into its features.
- An unseen building falls back to the typical level for its meter type and floor area, and any other unseen value
  to a zero profile. Missing numeric values are imputed with the training mean.

One encoding serves all cross-validation models: model ``m`` is trained on the rows whose ``fold`` is not ``m``.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce
from posixpath import join

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import IntegralType

from meterflow.operators.features import (
    BUILDING_PREDICTORS,
    CATEGORICAL_PREDICTORS,
    NULLABLE_NUMERIC_PREDICTORS,
    WEATHER_PREDICTORS,
)
from meterflow.operators.grouping import aggregate_by_key
from meterflow.operators.joins import is_broadcastable, sample_keys, skew_join
from meterflow.operators.lots import COPIES, Lots
from meterflow.operators.reshape import TIE_BREAKER, union_with_source, with_tie_breaker
from meterflow.session import run_concurrently, get_shuffle_partitions
from meterflow.sources.folders import (
    materialize,
    read_text,
    scratch_folder,
    scratch_scope,
    write_text,
)

NUM_ENCODING_FOLDS = 4
# Smoothing: each level is estimated as if there were this many extra rows with a level of zero.
LEVEL_PRIOR_ROWS = 1


@dataclass(frozen=True)
class Trend:
    value: str
    # Ridge penalty on the slope.
    prior: float
    # Errors within a day are correlated, so a trend that barely changes within a day is held out by whole days.
    held_out_by: str


TRENDS = {
    "cos24": Trend("cos(hour * pi() / 12)", 6, "row"),
    "sin24": Trend("sin(hour * pi() / 12)", 6, "row"),
    "cos12": Trend("cos(hour * pi() / 6)", 12, "row"),
    "sin12": Trend("sin(hour * pi() / 6)", 12, "row"),
    "weekend": Trend("if(weekday >= 5, 1D, 0D)", 10, "day"),
    "warmth": Trend("air_temperature / 10", 30, "day"),
}

PROFILED_CATEGORIES = ("meter", "primary_use", "site_id", "building_id")
# Model-specific features, each mapped to the predictor it represents.
_EFFECTS = {
    **{f"_{category}_level": category for category in ("meter", "building_id")},
    **{f"_{category}_effect": category for category in PROFILED_CATEGORIES},
}
# These have fixed cardinality, so the trees treat them as categorical. A categorical hour can isolate working hours
# in a single split; the hour is also included as a numeric feature.
NOMINAL_CARDINALITIES = {"weekday": 7, "hour": 24}
_NUMERIC_FEATURES = ("hour", *NULLABLE_NUMERIC_PREDICTORS)
_SHARED_FEATURES = ("weekday", *_NUMERIC_FEATURES)
# The source predictor for each slot of the feature vector.
SLOT_PREDICTORS = (*NOMINAL_CARDINALITIES, *_NUMERIC_FEATURES, *_EFFECTS.values())

# A profile has one entry per term, left-out encoding fold and model, sorted in that order. Term 0 is the level,
# treated as the slope on a constant. Encoding folds are numbered from 1, and 0 means that none is left out.
_ENTRY_KEYS = ("term", "left_out", "model")
_SUM_COLUMNS = ("count", "total", "xx", "xy")
_PRIOR_SQL = f"array({LEVEL_PRIOR_ROWS}, {', '.join(str(trend.prior) for trend in TRENDS.values())})[term]"
_PROFILE_SCHEMA = (
    "value bigint, meter int, slopes array<float>, means array<float>, "
    "area_lines array<struct<level: float, area: float, slope: float>>"
)


@dataclass(frozen=True)
class TrainingSummary:
    """Summary statistics of one model's training rows."""

    row_count: int
    mean_label: float
    means: dict[str, float]


@dataclass(frozen=True)
class Encoding:
    summaries: list[TrainingSummary]
    # One profile lookup table per category, keyed by ``value`` and ``meter``.
    profiles: dict[str, DataFrame]

    @property
    def columns(self) -> list[str]:
        """The output columns of ``describe`` used to assemble the feature vectors."""
        return [
            *_SHARED_FEATURES,
            *(
                f"{name}_{model_idx}"
                for name in _EFFECTS
                for model_idx in range(len(self.summaries))
            ),
        ]

    def describe(
        self,
        rows: DataFrame,
        sample: DataFrame | None = None,
        held_out: bool = False,
        lots: Lots | None = None,
    ) -> DataFrame:
        """Add every model's effect columns, using one join per category. ``sample`` is passed to ``skew_join``.

        Set ``held_out`` to use out-of-fold profiles for the rows that the encoding was fitted on. The model for a
        row's own ``fold`` was not trained on that row, so it encodes it like unseen data.

        If ``lots`` gives the buckets of the rows' series, the output is partitioned by them and includes ``COPIES``.
        """
        num_models, sample = len(self.summaries), (
            sample_keys(rows) if sample is None else sample
        )
        fold = "fold" if "fold" in rows.columns else -1
        entry_exprs = {
            f"_{name}_entry_{model_idx}": f"{model_idx} + {num_models} * {f'if({fold} = {model_idx}, 0, {encoding_fold})' if held_out else 0}"
            for name, encoding_fold in _encoding_fold_sql(rows).items()
            for model_idx in range(num_models)
        }
        helper_exprs = {
            "_area": _log_area_sql(rows),
            **entry_exprs,
            **{f"_{name}": trend.value for name, trend in TRENDS.items()},
        }
        large_categories = [
            category
            for category in PROFILED_CATEGORIES
            if not is_broadcastable(self.profiles[category])
        ]
        num_partitions = get_shuffle_partitions(rows.sparkSession)

        def with_effects(df, category):
            join_keys = dict.fromkeys((category, "meter"), "value") | {"meter": "meter"}
            key_exprs = [f"{source} AS {key}" for key, source in join_keys.items()]
            profiles_df = self.profiles[category].selectExpr(
                *key_exprs, "slopes", "means", "area_lines"
            )
            # The helper columns would double the size of a shuffled row, so drop them and recompute after the join.
            left_df = df.drop(*helper_exprs) if category in large_categories else df
            is_bucketed = lots and category == "building_id"
            if (
                category in large_categories
                and not is_bucketed
                and is_broadcastable(self.profiles[category], num_partitions)
            ):
                # Each partition of the profiles fits in memory, so use a hash join to avoid sorting the much larger side.
                profiles_df = profiles_df.hint("shuffle_hash")
            joined_df = (
                lots.join(left_df, profiles_df)
                if is_bucketed
                else skew_join(left_df, profiles_df, join_keys, sample=sample)
            )
            if "_area" not in joined_df.columns:
                joined_df = joined_df.selectExpr(
                    "*", *[f"{sql} AS {name}" for name, sql in helper_exprs.items()]
                )
            return joined_df.selectExpr(
                "* EXCEPT (slopes, means, area_lines)", *self._effects(category)
            )

        # Run shuffle joins first, while the rows are still narrow. All salted joins share a single sort.
        shuffle_categories = [
            category for category in large_categories if category != "building_id"
        ]
        encoded_df = reduce(
            with_effects,
            shuffle_categories,
            with_tie_breaker(rows) if large_categories else rows,
        )
        if lots:
            encoded_df = lots.deal(
                encoded_df.drop(TIE_BREAKER, *helper_exprs)
                if shuffle_categories
                else rows
            )
        encoded_df = reduce(
            with_effects,
            [
                category
                for category in PROFILED_CATEGORIES
                if category not in shuffle_categories
            ],
            encoded_df,
        )
        added_columns = [
            *self.columns[len(_SHARED_FEATURES) :],
            *([COPIES] if lots else []),
        ]
        return encoded_df.selectExpr(
            *[f"`{name}`" for name in (*rows.columns, *added_columns)]
        )

    def features(self, model_idx: int) -> Column:
        """Build one model's feature vector column from the output of ``describe``."""
        means = self.summaries[model_idx].means
        slots = [
            *NOMINAL_CARDINALITIES,
            *[
                f"coalesce({name}, {means[name]}D)" if name in means else name
                for name in _NUMERIC_FEATURES
            ],
            *[f"{name}_{model_idx}" for name in _EFFECTS],
        ]
        # Casting to float drops the low-order digits of the means, which depend on summation order.
        return array_to_vector(
            expr(f"array({', '.join(f'double(float({slot}))' for slot in slots)})")
        )

    def save(self, path: str) -> None:
        profiles_df = union_with_source(self.profiles, "category")
        _write_profiles(profiles_df, path)
        write_text(
            profiles_df.sparkSession,
            join(path, "summaries.json"),
            json.dumps(list(map(asdict, self.summaries))),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoding":
        summaries = [
            TrainingSummary(**summary)
            for summary in json.loads(read_text(spark, join(path, "summaries.json")))
        ]
        return cls(summaries, _read_profiles(spark, path))

    def _effects(self, category: str) -> Iterator[str]:
        """Yield SQL expressions that compute the category's level and effect per model from its joined profile."""
        num_models = len(self.summaries)
        for model_idx in range(num_models):
            # A lambda excludes this projection from whole-stage codegen, which would put all categories and models
            # into one method too large for the JVM to compile. Lambdas are interpreted, so it is placed in a branch
            # that is never taken.
            entry_col = f"_row_entry_{model_idx}"
            row_entry = f"if(size(slopes) = 0, transform(array({entry_col}), entry -> entry)[0], {entry_col})"
            if category == "meter":
                area_fit = f"get(area_lines, _row_entry_{model_idx})"
                yield f"{area_fit}.level + coalesce({area_fit}.slope * (_area - {area_fit}.area), 0D) AS _usual_level_{model_idx}"
            fallback_level = (
                f"_usual_level_{model_idx}" if category == "building_id" else "0D"
            )
            level = effect = f"coalesce(get(slopes, {row_entry}), {fallback_level}, 0D)"
            for term_idx, (name, trend) in enumerate(TRENDS.items(), start=1):
                offset = (NUM_ENCODING_FOLDS + 1) * num_models * term_idx + model_idx
                slope = (
                    f"get(slopes, _{trend.held_out_by}_entry_{model_idx} + {offset})"
                )
                effect += f" + coalesce({slope} * (_{name} - get(means, {offset})), 0D)"
            yield f"float({level}) AS _{category}_level_{model_idx}"
            yield f"float({effect}) AS _{category}_effect_{model_idx}"


def fit_encoding(rows: DataFrame, folds: int = 0) -> Encoding:
    """Fit an encoding on labelled rows in one aggregation, for one model per ``fold`` or a single model without folds."""
    non_integral_columns = [
        name
        for name in CATEGORICAL_PREDICTORS
        if not isinstance(rows.schema[name].dataType, IntegralType)
    ]
    if non_integral_columns:
        raise TypeError(
            f"categories must be whole numbers; encode {', '.join(non_integral_columns)} with a Vocabulary first"
        )
    spark = rows.sparkSession
    num_models = max(folds, 1)
    with_fold_df = rows if folds else rows.withColumn("fold", lit(-1))

    def store_profiles():
        with scratch_folder(spark) as path, scratch_scope():
            _write_profiles(
                _fit_profiles(materialize(_compute_moments(with_fold_df, num_models))),
                path,
            )
        return path

    summaries, path = run_concurrently(
        spark, [partial(_summaries, with_fold_df, num_models), store_profiles]
    )
    return Encoding(summaries, _read_profiles(spark, path))


def _summaries(rows: DataFrame, models: int) -> list[TrainingSummary]:
    columns = ("label", *NULLABLE_NUMERIC_PREDICTORS)
    agg_exprs = [
        expr(f"(count({name}) AS n, nvl(sum(double({name})), 0) AS total) AS {name}")
        for name in columns
    ]
    fold_stats = rows.groupBy("fold").agg(*agg_exprs).collect()

    def build_summary(model_idx):
        train_stats = [stats for stats in fold_stats if stats.fold != model_idx]
        counts = {name: sum(stats[name].n for stats in train_stats) for name in columns}
        if not counts["label"]:
            raise ValueError("there are no rows to train on")
        means = {
            name: sum(stats[name].total for stats in train_stats) / max(counts[name], 1)
            for name in columns
        }
        return TrainingSummary(counts["label"], means.pop("label"), means)

    return [build_summary(model_idx) for model_idx in range(models)]


def _compute_moments(rows: DataFrame, models: int) -> DataFrame:
    """Compute ``count``, ``total``, ``xx``, ``xy`` and ``area`` per category combination and profile entry.

    A trend's sums of squares and cross products are centered on each combination's own means. Summing them therefore
    gives slopes that are not biased by which meters happened to report in which season.
    """
    fold_sql = _encoding_fold_sql(rows)
    terms = [Trend("1D", LEVEL_PRIOR_ROWS, "row"), *TRENDS.values()]
    stack_args = ", ".join(
        f"{term_idx}, _{term.held_out_by}, double({term.value})"
        for term_idx, term in enumerate(terms)
    )
    fold_model_pairs = ", ".join(
        f"({left_out}, {model_idx})"
        for left_out in range(NUM_ENCODING_FOLDS + 1)
        for model_idx in range(models)
    )
    moment_exprs = {"n": "1", "x": "x", "y": "label", "xx": "x * x", "xy": "x * label"}

    def train_sum_sql(name):
        return f"sum(if(fold != model AND part != left_out, {name}, 0))"

    def centered_sum_sql(name):
        return f"{train_sum_sql('x' + name)} - if(term = 0, 0, nvl(try_divide({train_sum_sql('x')} * {train_sum_sql(name)}, {train_sum_sql('n')}), 0))"

    def aggregate_by_encoding_fold(df):
        fold_exprs = [f"{sql} AS _{name}" for name, sql in fold_sql.items()]
        agg_exprs = [
            expr(f"sum(nvl2(x, {sql}, 0)) AS {name}")
            for name, sql in moment_exprs.items()
        ]
        return (
            df.selectExpr("*", *fold_exprs, f"{_log_area_sql(rows)} AS _area")
            .selectExpr(
                *PROFILED_CATEGORIES,
                "fold",
                "label",
                "_area",
                f"stack({len(terms)}, {stack_args}) AS (term, part, x)",
            )
            .groupBy(*PROFILED_CATEGORIES, "fold", "term", "part")
            .agg(expr("max(_area) AS area"), *agg_exprs)
        )

    def aggregate_by_entry(partial_sums_df):
        return (
            partial_sums_df.selectExpr(
                "*", f"inline(array({fold_model_pairs})) AS (left_out, model)"
            )
            .groupBy(*PROFILED_CATEGORIES, *_ENTRY_KEYS)
            .agg(
                expr("max(area) AS area"),
                expr("sum(if(fold != model, n, 0)) AS count"),
                expr("sum(if(fold != model, x, 0)) AS total"),
                *[expr(f"{centered_sum_sql(name)} AS x{name}") for name in "xy"],
            )
        )

    return aggregate_by_key(
        rows, PROFILED_CATEGORIES, aggregate_by_encoding_fold, aggregate_by_entry
    )


def _compute_parent_stats(moments_df: DataFrame) -> DataFrame:
    """Compute the global (``all_rows``), per-type (``own_rows``) and floor area (``line``) fits per meter type and entry.

    Each parent fit holds the term's ``mean``, its regularized ``slope`` and the ``exact`` least-squares slope.
    """

    def ridge_fit_sql(sums, prior_mean):
        count, total, xx, xy = sums
        slope = f"{prior_mean} + ({xy} - {prior_mean} * {xx}) / ({xx} + {_PRIOR_SQL})"
        return f"(try_divide({total}, {count}) AS mean, {slope} AS slope, nvl(try_divide({xy}, {xx}), 0) AS exact)"

    global_sums = [
        f"sum({name}) OVER (PARTITION BY {', '.join(_ENTRY_KEYS)})"
        for name in _SUM_COLUMNS
    ]
    area_fit_fields = {
        "level": "line_level - own_rows.slope",
        "area": "line_area",
        "slope": "line_slope",
    }
    return (
        moments_df.groupBy("meter", *_ENTRY_KEYS)
        .agg(
            *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
            *_area_regression_columns(),
        )
        .selectExpr("*", f"{ridge_fit_sql(global_sums, 0)} AS all_rows")
        .selectExpr(
            "*",
            f"{ridge_fit_sql(_SUM_COLUMNS, 'if(term = 0, all_rows.exact, all_rows.slope)')} AS own_rows",
        )
        .selectExpr(
            "meter",
            *_ENTRY_KEYS,
            "all_rows",
            "own_rows",
            f"({_round_fields_sql(area_fit_fields)}) AS line",
        )
    )


def _fit_profiles(moments_df: DataFrame) -> DataFrame:
    """Fit a profile for each category value to the residuals of its parent fit.

    The parent's unregularized slope is subtracted, because the trees would pick up even a small remainder of it.
    """
    map_args = ", ".join(f"'{name}', bigint({name})" for name in PROFILED_CATEGORIES)
    # Seasonal adjustment: e.g. the level of a value seen only in summer is compared with its parent's summer level.
    season_sql = "sum(parent.slope * (mean - parent.mean)) OVER (PARTITION BY category, value, meter, left_out, model)"
    slope_sql = (
        f"(xy - (parent.exact + if(term = 0, season, 0)) * xx) / (xx + {_PRIOR_SQL})"
    )
    fields_sql = _round_fields_sql(
        {"slope": f"if(term = 0 AND xx = 0, null, {slope_sql})", "mean": "mean"}
    )
    return (
        moments_df.selectExpr("*", f"explode(map({map_args})) AS (category, value)")
        .groupBy("category", "value", "meter", *_ENTRY_KEYS)
        .agg(
            F.sum("xx").alias("xx"),
            F.sum("xy").alias("xy"),
            expr("try_divide(sum(total), sum(count)) AS mean"),
        )
        .join(materialize(_compute_parent_stats(moments_df)), ["meter", *_ENTRY_KEYS])
        .selectExpr(
            "* EXCEPT (all_rows, own_rows)",
            "if(category = 'meter', all_rows, own_rows) AS parent",
        )
        .repartition("category", "value", "meter")
        .selectExpr("*", f"{season_sql} AS season")
        .groupBy("category", "value", "meter")
        .agg(
            expr(
                f"sort_array(collect_list(({', '.join(_ENTRY_KEYS)}, {fields_sql}, line))) AS entries"
            )
        )
        .selectExpr(
            "category",
            "value",
            "int(meter) AS meter",
            "entries.slope AS slopes",
            "entries.mean AS means",
            "filter(entries, entry -> category = 'meter' AND entry.term = 0).line AS area_lines",
        )
    )


def _round_fields_sql(fields: dict[str, str]) -> str:
    """Return SQL that rounds and aliases each field, dropping low-order digits that depend on summation order."""
    return ", ".join(
        f"float(rint(({sql}) * 1e6) / 1e6) AS {name}" for name, sql in fields.items()
    )


def _area_regression_columns() -> list[Column]:
    """Return aggregates that regress each meter's mean label on its log floor area, for the level entries.

    Meters are weighted equally regardless of row count, and consumption is assumed to grow no faster than area.
    """
    y = "if(term = 0, try_divide(xy, xx), null)"
    x = "if(xx > 0, area, null)"
    slope = f"if(min({x}) < max({x}), least(greatest(regr_slope({y}, {x}), 0), 1), 0)"
    return [
        expr(f"avg({y}) AS line_level"),
        expr(f"avg({x}) AS line_area"),
        expr(f"{slope} AS line_slope"),
    ]


def _write_profiles(profiles_df: DataFrame, path: str) -> None:
    profiles_df.write.partitionBy("category").parquet(path)


def _read_profiles(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read each category's partition directory separately, so that Spark knows its size and broadcasts small ones."""
    return {
        name: spark.read.schema(_PROFILE_SCHEMA).parquet(join(path, f"category={name}"))
        for name in PROFILED_CATEGORIES
    }


def _encoding_fold_sql(rows: DataFrame) -> dict[str, str]:
    """Return SQL that hashes rows to encoding folds by meter and time, and by meter and day. Duplicates share both folds."""
    excluded_columns = (
        *BUILDING_PREDICTORS,
        *WEATHER_PREDICTORS,
        "fold",
        "label",
        "meter_reading",
    )
    row_key = ", ".join(
        f"`{name}`" for name in rows.columns if name not in excluded_columns
    )
    hash_keys = {
        "row": row_key,
        "day": "building_id, meter, date(ts)" if "ts" in rows.columns else row_key,
    }
    return {
        name: f"int(pmod(xxhash64({columns}), {NUM_ENCODING_FOLDS}) + 1)"
        for name, columns in hash_keys.items()
    }


def _log_area_sql(rows: DataFrame) -> str:
    """Return SQL for the log floor area, whether ``square_feet`` is a raw integer or already log-transformed."""
    is_raw = isinstance(rows.schema["square_feet"].dataType, IntegralType)
    return f"if(square_feet > 0, {'log1p(square_feet)' if is_raw else 'square_feet'}, null)"
