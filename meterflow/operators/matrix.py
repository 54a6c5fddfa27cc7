"""Convert training data into a dense feature matrix for tree-based models."""

from functools import partial, reduce
from operator import add

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit

from meterflow.operators.features import NULLABLE_NUMERIC_PREDICTORS
from meterflow.operators.vocabulary import Vocabulary
from meterflow.session import run_concurrently
from meterflow.sources.folders import materialize

_CODE_NAMES = {
    "building_id": "building_code",
    "site_id": "site_code",
    "meter": "meter_code",
    "primary_use": "use_code",
}


def build_dense_matrix(training_df: DataFrame) -> DataFrame:
    """Encode categorical columns as contiguous integers and impute numeric nulls with the column mean.

    Null categories get the next unused code. ``missing_mask`` has one bit per ``NULLABLE_NUMERIC_PREDICTORS``
    column, set if the value was imputed. The encoded columns and ``weekday`` are marked as nominal for Spark ML.
    """
    df = materialize(training_df)
    means, *vocabularies = run_concurrently(
        df.sparkSession,
        [
            df.agg(
                *[avg(name).alias(name) for name in NULLABLE_NUMERIC_PREDICTORS]
            ).first,
            *[partial(Vocabulary.fit, df, column) for column in _CODE_NAMES],
        ],
    )

    encoded_cols = []
    for (column, name), vocabulary in zip(_CODE_NAMES.items(), vocabularies):
        df = vocabulary.encode(df, column, name)
        encoded_cols.append(
            _with_nominal_metadata(
                coalesce(name, lit(vocabulary.size)), name, vocabulary.size + 1
            )
        )
    missing_bits = (
        col(name).isNull().cast("int") * (1 << bit)
        for bit, name in enumerate(NULLABLE_NUMERIC_PREDICTORS)
    )
    return df.select(
        "ts",
        *encoded_cols,
        _with_nominal_metadata(col("weekday"), "weekday", 7),
        *[
            coalesce(name, lit(means[name] or 0.0)).alias(name)
            for name in NULLABLE_NUMERIC_PREDICTORS
        ],
        "hour",
        reduce(add, missing_bits).alias("missing_mask"),
        "label",
    )


def assemble_feature_vectors(matrix: DataFrame) -> DataFrame:
    """Assemble the matrix into ``features`` and ``label`` columns for Spark ML, preserving categorical metadata."""
    # VectorAssembler only reads the metadata of double columns.
    feature_fields = [
        field for field in matrix.schema if field.name not in ("ts", "label")
    ]
    double_cols = [
        col(field.name).cast("double").alias(field.name, metadata=field.metadata)
        for field in feature_fields
    ]
    assembler = VectorAssembler(
        inputCols=[field.name for field in feature_fields], outputCol="features"
    )
    return assembler.transform(matrix.select(*double_cols, "label")).select(
        "features", "label"
    )


def _with_nominal_metadata(code: Column, name: str, num_categories: int) -> Column:
    return code.alias(
        name,
        metadata={
            "ml_attr": {"type": "nominal", "name": name, "num_vals": num_categories}
        },
    )
