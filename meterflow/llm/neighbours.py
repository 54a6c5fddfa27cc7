"""Range partitioning with overlap, so that each task has the neighbours of all its rows."""

import json
from bisect import bisect_left
from collections import defaultdict
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    dense_rank,
    desc,
    from_json,
    get,
    inline,
    least,
    lit,
    posexplode,
    spark_partition_id,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from meterflow.llm.matches import record
from meterflow.session import get_shuffle_partitions


def range_partition_with_overlap(
    df: DataFrame, keys: DataFrame, reach: int
) -> DataFrame:
    """Shuffle rows into consecutive key ranges, one per partition, and add ``range_no`` and ``is_own``.

    Rows with the ``reach`` keys before and after a range are replicated into it with ``is_own`` set to false, so
    results computed from that many neighbours do not depend on the partition boundaries. ``keys`` must hold only
    the key column of ``df``, without nulls, and should be cheap to read twice. ``df`` itself is shuffled once.
    """
    (key_field,) = keys.schema
    bounds = _compute_range_bounds(keys, reach)
    bound_index = col("_passed")
    lower_range = (bound_index / 3).cast("int")
    region = bound_index % 3
    targets = array(
        record(range_no=lower_range, is_own=region < 2),
        record(range_no=lower_range + 1, is_own=region == 2),
    )
    indexed = df.withColumn(
        "_passed", _bisect_right(col(key_field.name), bounds, key_field.dataType)
    )
    replicated = indexed.select(
        *df.columns, inline(F.slice(targets, 1, least(region, lit(1)) + 1))
    )
    return replicated.repartitionById(len(bounds) // 3 + 1, "range_no")


def range_partition_with_anchors(
    df: DataFrame, keys: DataFrame, anchors: DataFrame, reach: int
) -> DataFrame:
    """Like ``range_partition_with_overlap``, but only keys in ``anchors`` count as neighbours, at any distance.

    Boundaries are computed from all ``keys``, so a long run of keys without an anchor still spans many ranges.
    """
    (key_field,), spark = keys.schema, df.sparkSession
    partitioned = keys.repartitionByRange(
        get_shuffle_partitions(spark), key_field.name
    ).withColumn("part", spark_partition_id())
    bounds = sorted(
        min_key
        for _, min_key in partitioned.groupBy("part")
        .agg(F.min(key_field.name))
        .collect()
    )[1:]
    own_range = _bisect_right(col(key_field.name), bounds, key_field.dataType)

    boundary_keys = _collect_boundary_keys(
        anchors.withColumn("range_no", own_range), key_field.name, reach
    )
    replica_ranges = defaultdict(list)
    for range_no, (start, end) in enumerate(
        pairwise(
            [
                0,
                *(bisect_left(boundary_keys, bound) for bound in bounds),
                len(boundary_keys),
            ]
        )
    ):
        for anchor in (
            boundary_keys[max(start - reach, 0) : start]
            + boundary_keys[end : end + reach]
        ):
            replica_ranges[anchor].append(range_no)
    replica_lookup = spark.createDataFrame(
        list(replica_ranges.items()), keys.schema.toDDL() + ", _visits array<int>"
    )

    targets = posexplode(concat(array(own_range), coalesce("_visits", array()))).alias(
        "_at", "range_no"
    )
    exploded = df.join(broadcast(replica_lookup), key_field.name, "left").select(
        "*", targets
    )
    replicated = exploded.select(
        *df.columns, "range_no", (col("_at") == 0).alias("is_own")
    )
    return replicated.repartitionById(len(bounds) + 1, "range_no")


def _collect_boundary_keys(df: DataFrame, key: str, count: int) -> list:
    """Collect the first and last ``count`` distinct keys of every range, in ascending order."""
    ranks = [
        dense_rank().over(Window.partitionBy("range_no").orderBy(order(key)))
        for order in (asc, desc)
    ]
    boundary_rows = df.withColumn("place", least(*ranks)).filter(col("place") <= count)
    return sorted(
        row[0] for row in boundary_rows.select(key, "range_no").distinct().collect()
    )


def _compute_range_bounds(keys: DataFrame, reach: int) -> list:
    """Return three keys per partition boundary: the overlap start, the split point and the first key past the overlap."""
    (key,) = keys.columns
    partitioned = keys.distinct().repartitionByRange(
        get_shuffle_partitions(keys.sparkSession), key
    )
    row_number = F.row_number().over(Window.partitionBy("part").orderBy(key))
    ranked = partitioned.withColumn("part", spark_partition_id()).withColumn(
        "place", row_number
    )
    bounds = ranked.filter(col("place") <= 2 * reach + 1).filter(
        (col("place") - 1) % reach == 0
    )
    triples = bounds.filter("part > 0").groupBy("part").agg(collect_list(key)).collect()
    return sorted(
        bound for _, triple in triples if len(triple) == 3 for bound in triple
    )


def _bisect_right(value: Column, sorted_values: list, data_type: DataType) -> Column:
    """Count the ascending ``sorted_values`` that are less than or equal to ``value``, using binary search."""
    sorted_array = from_json(lit(json.dumps(sorted_values)), ArrayType(data_type))
    strides = lit(
        [2**power for power in range(len(sorted_values).bit_length(), -1, -1)]
    )

    def advance(count, stride):
        return when(
            get(sorted_array, count + stride - 1) <= value, count + stride
        ).otherwise(count)

    return aggregate(strides, lit(0), advance)
