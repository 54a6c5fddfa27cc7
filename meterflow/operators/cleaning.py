"""Filter out known bad meter readings."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, log1p

from meterflow.functions.clock import timestamp_ntz_lit


@dataclass(frozen=True)
class CleaningRules:
    """Rules for two known faults: a building with implausibly high readings, and meters that read zero until fixed."""

    outlier_building: int = 1099
    last_suspect_building: int = 104
    suspect_meter: int = 0
    meters_fixed_at: datetime = datetime(2016, 5, 20)

    def is_outlier(self) -> Column:
        return col("building_id").eqNullSafe(self.outlier_building)

    def is_suspect_building(self) -> Column:
        return col("building_id").isNotNull() & (
            col("building_id") <= self.last_suspect_building
        )

    def is_suspect_meter(self) -> Column:
        return self.is_suspect_building() & col("meter").eqNullSafe(self.suspect_meter)

    def is_before_fix(self) -> Column:
        return col("ts").isNotNull() & (
            col("ts") < timestamp_ntz_lit(self.meters_fixed_at)
        )

    def in_false_zero_window(self) -> Column:
        return self.is_suspect_meter() & self.is_before_fix()

    def is_kept(self) -> Column:
        """Return a null-safe predicate that supports Parquet pushdown. A null key does not cause a row to be dropped."""
        return ~self.is_outlier() & ~self.in_false_zero_window()


DEFAULT_CLEANING_RULES = CleaningRules()


def apply_cleaning_rules(
    readings: DataFrame, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    return readings.filter(rules.is_kept())


def history(
    readings: DataFrame, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Return the cleaned, non-negative readings for training, with ``label`` = ln(1 + reading)."""
    valid_readings = apply_cleaning_rules(readings, rules).filter(
        col("meter_reading") >= 0
    )
    return valid_readings.withColumn("label", log1p("meter_reading"))
