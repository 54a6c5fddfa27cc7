"""Publish prepared tables for downstream consumers."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from meterflow.functions.numeric import total
from meterflow.operators.cleaning import (
    DEFAULT_CLEANING_RULES,
    CleaningRules,
    apply_cleaning_rules,
)
from meterflow.operators.features import BuildingCoding
from meterflow.operators.joins import skew_join, filter_metered_buildings
from meterflow.operators.narrowing import (
    downcast_numeric_columns,
    compute_numeric_ranges,
)
from meterflow.sources.folders import resolve_output_folder
from meterflow.sources.tables import publish, read_table, read_tables, table_path

log = logging.getLogger(__name__)


def clean_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Write and return ``clean_readings``: the readings without the outlier building and the false zeros."""
    readings = apply_cleaning_rules(
        read_table(spark, data_dir, "meter_readings"), rules
    )
    return publish(
        readings,
        resolve_output_folder(spark, output_dir, "clean_readings"),
        "clean_readings",
    )


def encode_primary_use(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Save the ``primary_use`` values seen in training as ``use_vocabulary``, and return all buildings label-encoded.

    ``is_unseen`` flags buildings whose category does not appear in the training data.
    """
    readings, buildings = read_tables(spark, data_dir, "meter_readings", "buildings")
    vocabulary = BuildingCoding.fit(
        apply_cleaning_rules(readings, rules), buildings
    ).uses
    vocabulary.save(
        table_path(
            resolve_output_folder(spark, output_dir, "encode_primary_use"),
            "use_vocabulary",
        )
    )
    encoded = vocabulary.encode(
        buildings.select("building_id", "primary_use"), "primary_use", "use_code"
    )
    return encoded.withColumn("is_unseen", col("use_code").eqNullSafe(vocabulary.size))


def narrow_joined_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join readings to buildings, downcast numerics to the smallest type that fits, and write ``joined_readings``.

    The types and bytes saved are written to ``joined_readings_sizes``. Returns the written rows cast back
    to their original types, which shows the precision that downstream readers will get.
    """
    folder = resolve_output_folder(spark, output_dir, "narrow_joined_readings")
    readings, buildings = read_tables(spark, data_dir, "meter_readings", "buildings")
    joined = skew_join(readings, buildings, ["building_id"], in_file_order=True)
    # Derive the joined value ranges from the readings and the buildings they reference, so the join runs only once.
    building_ranges = compute_numeric_ranges(
        filter_metered_buildings(buildings, readings).drop("building_id")
    )
    ranges = compute_numeric_ranges(readings).unionByName(
        building_ranges.withColumn("n_rows", lit(readings.count()))
    )
    downcast_result = downcast_numeric_columns(joined, ranges)
    published_df = publish(downcast_result.rows, folder, "joined_readings")

    publish(downcast_result.report.coalesce(1), folder, "joined_readings_sizes")
    bytes_before, bytes_after = downcast_result.report.agg(
        total("bytes_before"), total("bytes_after")
    ).first()
    percent_saved = 100 * (1 - bytes_after / bytes_before) if bytes_before else 0.0
    log.info(
        "numeric columns shrank from %d to %d bytes, by %.1f percent",
        bytes_before,
        bytes_after,
        percent_saved,
    )
    return published_df.select(
        *[col(field.name).cast(field.dataType) for field in joined.schema]
    )
