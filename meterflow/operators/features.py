"""Build the eleven energy-use predictors for readings and forecast requests."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    log1p,
    monotonically_increasing_id,
    rand,
    struct,
    when,
)

from meterflow.functions.clock import timestamp_ntz_lit, hour_and_weekday_columns
from meterflow.operators.joins import (
    KEY_SAMPLE_FRACTION,
    is_broadcastable,
    sample_keys,
    skew_join,
    filter_metered_buildings,
    prune_to_matching_days,
)
from meterflow.operators.reshape import TIE_BREAKER, with_tie_breaker
from meterflow.operators.vocabulary import Vocabulary
from meterflow.operators.weather import EXPECTED_SITES, deduplicate_weather, repair
from meterflow.schemas import READING_KEY, WEATHER_KEY
from meterflow.session import run_concurrently
from meterflow.sources.folders import materialize

BUILDING_PREDICTORS = ("site_id", "primary_use", "square_feet")
WEATHER_PREDICTORS = (
    "air_temperature",
    "cloud_coverage",
    "dew_temperature",
    "precip_depth_1_hr",
)
DERIVED_PREDICTORS = (*BUILDING_PREDICTORS, *WEATHER_PREDICTORS, "hour", "weekday")
PREDICTORS = ("building_id", "meter", *DERIVED_PREDICTORS)

CATEGORICAL_PREDICTORS = ("building_id", "site_id", "meter", "primary_use", "weekday")
NULLABLE_NUMERIC_PREDICTORS = ("square_feet", *WEATHER_PREDICTORS)

HOLDOUT_START = datetime(2016, 10, 1)


@dataclass(frozen=True)
class Surroundings:
    """Building and repaired weather lookup tables, prepared once and reused across feature joins."""

    buildings: DataFrame
    weather: DataFrame
    # Sampled building IDs and timestamps of the input rows, if available from an earlier scan.
    sample: DataFrame | None = None

    def attach(
        self, df: DataFrame, in_file_order: bool = False, weather_repeats: bool = False
    ) -> DataFrame:
        """Left-join the building columns and the site's weather at exactly ``ts``, then add ``hour`` and ``weekday``.

        Unmatched rows are kept with nulls. A row is repeated for every matching weather row.
        Both flags behave like their counterparts in ``skew_join``.
        """
        sample = self.housed_sample(df)
        with_buildings = skew_join(
            with_tie_breaker(df, in_file_order),
            self.buildings,
            ["building_id"],
            sample=sample,
        )
        enriched = skew_join(
            with_buildings,
            self.weather,
            WEATHER_KEY,
            sample=sample,
            table_repeats=weather_repeats,
        )
        return enriched.drop(TIE_BREAKER).withColumns(
            hour_and_weekday_columns(col("ts"))
        )

    def housed_sample(self, df: DataFrame) -> DataFrame:
        """Return a sample of the rows joined to their buildings, for hot key detection."""
        return (sample_keys(df) if self.sample is None else self.sample).join(
            self.buildings, "building_id", "left"
        )

    def during(self, df: DataFrame) -> "Surroundings":
        """Prune the weather to the days in ``df`` so that a micro-batch does not shuffle the whole table."""
        return replace(self, weather=prune_to_matching_days(self.weather, df))

    def training_rows(
        self, readings: DataFrame, in_file_order: bool = False
    ) -> DataFrame:
        """Return the predictors for each reading, with ``label`` = ln(1 + reading)."""
        features = self.baseline_rows(readings, in_file_order)
        return features.withColumn("label", log1p("meter_reading")).drop(
            "meter_reading"
        )

    def baseline_rows(
        self, readings: DataFrame, in_file_order: bool = False
    ) -> DataFrame:
        """Return the predictors for each reading, with the untransformed ``meter_reading``."""
        enriched = self.attach(readings, in_file_order, weather_repeats=True)
        return enriched.select(*READING_KEY, *DERIVED_PREDICTORS, "meter_reading")

    def scoring_rows(
        self, requests: DataFrame, in_file_order: bool = False
    ) -> DataFrame:
        return self.attach(requests, in_file_order).select(
            "row_id", *READING_KEY, *DERIVED_PREDICTORS
        )


@dataclass(frozen=True)
class BuildingCoding:
    """Encoder for building features, fitted on the training readings and reused for scoring."""

    uses: Vocabulary
    log_area: bool = True

    @classmethod
    def fit(
        cls, readings: DataFrame, buildings: DataFrame, log_area: bool = True
    ) -> "BuildingCoding":
        return cls(
            Vocabulary.fit(
                filter_metered_buildings(buildings, readings), "primary_use"
            ),
            log_area,
        )

    def apply(self, buildings: DataFrame) -> DataFrame:
        features = select_building_predictors(buildings, self.log_area)
        return materialize(self.uses.encode(features, "primary_use", "primary_use"))


def select_building_predictors(
    buildings: DataFrame, log_area: bool = True
) -> DataFrame:
    """Select the building columns used by the models, leaving ``primary_use`` unencoded."""
    features = buildings.select("building_id", *BUILDING_PREDICTORS)
    return (
        features.withColumn("square_feet", log1p("square_feet"))
        if log_area
        else features
    )


def training_weather(
    weather: DataFrame, sites: Sequence[int] = EXPECTED_SITES, for_stream: bool = False
) -> DataFrame:
    """Repair and materialize weather for joining to readings. All ``sites`` are included, even without input rows."""
    return _materialize_weather(
        repair(weather, WEATHER_PREDICTORS, sites).drop("is_added"), for_stream
    )


def scoring_weather(
    weather: DataFrame, sites: Sequence[int] = EXPECTED_SITES, for_stream: bool = False
) -> DataFrame:
    """Like ``training_weather``, but average rows with duplicate keys so that each request gets one forecast."""
    return _materialize_weather(
        deduplicate_weather(
            repair(weather, WEATHER_PREDICTORS, sites), WEATHER_PREDICTORS
        ),
        for_stream,
    )


def fit_feature_context(
    readings: DataFrame,
    buildings: DataFrame,
    prepare_weather: Callable[[], DataFrame],
    log_area: bool = True,
) -> tuple[Surroundings, BuildingCoding]:
    """Fit the building encoder and sample the readings in a single pass, preparing the weather concurrently."""

    def encode_buildings():
        building_keys, sample = _scan_building_keys(readings)
        encoder = BuildingCoding.fit(building_keys, buildings, log_area)
        return encoder, encoder.apply(buildings), sample

    (encoder, encoded, sample), weather = run_concurrently(
        readings.sparkSession, [encode_buildings, prepare_weather]
    )
    return Surroundings(encoded, weather, sample), encoder


def is_validation(holdout_start: datetime = HOLDOUT_START) -> Column:
    return col("ts") >= timestamp_ntz_lit(holdout_start)


def _scan_building_keys(readings: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return a table covering every building ID in the readings and a key sample, or ``(readings, None)`` if small."""
    if is_broadcastable(readings):
        return readings, None
    # The unique position stops distinct() from collapsing duplicate rows in the sample.
    sampled = when(
        rand(0) < KEY_SAMPLE_FRACTION,
        struct("ts", monotonically_increasing_id().alias("position")),
    )
    building_keys = materialize(
        readings.select("building_id", sampled.alias("drawn")).distinct()
    )
    return building_keys, building_keys.filter(col("drawn").isNotNull()).select(
        "building_id", "drawn.ts"
    )


def _materialize_weather(repaired: DataFrame, for_stream: bool) -> DataFrame:
    """Materialize the weather so that Spark has size statistics for broadcast decisions and sampling is cheap.

    For streaming, sort by timestamp so that each micro-batch join can skip data outside its own days.
    """
    return materialize(repaired.sortWithinPartitions("ts") if for_stream else repaired)
