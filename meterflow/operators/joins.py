"""Skew-aware joins that spread hot keys across multiple tasks."""

import math
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from meterflow.functions.clock import day_of, timestamp_ntz_lit
from meterflow.operators.reshape import TIE_BREAKER, with_tie_breaker
from meterflow.session import get_shuffle_partitions
from meterflow.sources.folders import materialize
from meterflow.sources.records import from_records
from meterflow.sources.tables import estimate_size_bytes

KEY_SAMPLE_FRACTION = 0.01
# Keys with fewer sampled rows than this are too small to be worth salting.
MIN_HOT_SAMPLE_ROWS = 10
# Maximum number of 64-bit words in the Bloom filter, which caps its broadcast size at about 64 MB.
BLOOM_FILTER_WORDS = 2**21


def skew_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    sample: DataFrame | None = None,
    *,
    in_file_order: bool = False,
    table_repeats: bool = False,
) -> DataFrame:
    """Run a left, inner, semi or anti join, salting the hot keys of ``left_df``.

    Uses a plain join if either side is within Spark's broadcast threshold. Otherwise, a sample identifies
    the keys that would overload a shuffle partition. Their rows are salted across several partitions and the
    matching ``right_df`` rows are replicated per salt. Adaptive query execution (AQE) alone is not enough: it cannot
    split a join whose other side was just aggregated on the same keys, or the right side of a left join.

    Set ``table_repeats`` to also salt the hot keys of ``right_df`` in a left or inner join to a stored table.
    ``sample`` affects only the salting, never the result. Pass one if ``left_df`` is expensive to compute.
    ``in_file_order`` skips a sort; see ``with_tie_breaker``.
    """
    join_keys = list(join_keys)
    if is_broadcastable(right_df) or (is_broadcastable(left_df) and not table_repeats):
        return left_df.join(right_df, join_keys, how)
    # Equal keys must have the same type to produce the same hash.
    typed_keys = [col(key).try_cast(left_df.schema[key].dataType) for key in join_keys]
    left_hot_keys = find_hot_keys(
        sample_keys(left_df) if sample is None else sample, typed_keys
    )
    right_hot_keys = (
        find_hot_keys(sample_keys(right_df), typed_keys) if table_repeats else {}
    )
    if not (left_hot_keys or right_hot_keys):
        return left_df.join(right_df, join_keys, how)

    records = [
        {
            "_key_hash": key_hash,
            "_row_salts": left_hot_keys.get(key_hash),
            "_table_salts": right_hot_keys.get(key_hash),
        }
        for key_hash in left_hot_keys | right_hot_keys
    ]
    salt_counts = from_records(
        left_df.sparkSession,
        records,
        "_key_hash bigint, _row_salts int, _table_salts int",
    )
    num_left_salts, num_right_salts = (
        coalesce(name, lit(1)) for name in ("_row_salts", "_table_salts")
    )

    def add_salt(
        df, has_hot_keys, num_splits, split_stride, num_replicas, replica_stride
    ):
        """Give left records one row of the key's salt grid and right records one column, so each pair matches once."""
        numbered = (
            with_tie_breaker(df, in_file_order or df is right_df)
            if has_hot_keys
            else df
        )
        hashed = numbered.withColumn("_key_hash", xxhash64(*typed_keys))
        start = (
            pmod(F.hash(TIE_BREAKER), num_splits) * split_stride
            if has_hot_keys
            else lit(0)
        )
        salts = explode(
            sequence(start, start + (num_replicas - 1) * replica_stride, replica_stride)
        ).alias("_salt")
        return hashed.join(broadcast(salt_counts), "_key_hash", "left").select(
            *df.columns, "_table_salts", salts
        )

    salted_left = add_salt(
        left_df, left_hot_keys, num_left_salts, num_right_salts, num_right_salts, lit(1)
    )
    salted_right = add_salt(
        right_df,
        right_hot_keys,
        num_right_salts,
        lit(1),
        num_left_salts,
        num_right_salts,
    ).withColumnRenamed("_table_salts", "_matched")
    joined = salted_left.join(salted_right, [*join_keys, "_salt"], how)
    if right_hot_keys:
        # Drop spurious unmatched rows: a key that is hot on the right has matches, even if none has this salt.
        joined = joined.filter(col("_matched").eqNullSafe(col("_table_salts")))
    return joined.drop("_salt", "_table_salts", "_matched")


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys_df`` and rows that definitely do not.

    Uses a blocked Bloom filter. The false positive rate is 2% at ten million keys and rises
    beyond that. Key types must match on both sides.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(key_hash, lit(BLOOM_FILTER_WORDS))
    first_bit, second_bit = (
        call_function(
            "shiftleft",
            lit(1).cast("bigint"),
            shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (52, 58)
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = materialize(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    probed = df.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(might_match).select(*df.columns), probed.filter(
        ~might_match
    ).select(*df.columns)


def with_site_id(df: DataFrame, buildings: DataFrame) -> DataFrame:
    """Add each row's ``site_id``, or null if its building is missing from ``buildings``."""
    return skew_join(df, buildings.select("building_id", "site_id"), ["building_id"])


def filter_metered_buildings(buildings: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the buildings that have at least one reading."""
    return buildings.join(
        readings.select("building_id").distinct(), "building_id", "left_semi"
    )


def aggregate_by_building_attribute(
    attribute: str,
    df: DataFrame,
    buildings: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, Column],
) -> DataFrame:
    """Compute counts and sums by ``keys`` and a building ``attribute``, which is null for unknown buildings.

    If the building lookup is too large to broadcast, rows are pre-aggregated per building. The join then
    shuffles partial aggregates instead of readings, so hot buildings do not skew it.
    """
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    building_lookup = buildings.select("building_id", attribute)
    if not is_broadcastable(building_lookup):
        df = df.groupBy("building_id", *keys).agg(*agg_exprs)
        agg_exprs = [F.sum(name).alias(name) for name in aggregations]
    return (
        df.join(building_lookup, "building_id", "left")
        .groupBy(attribute, *keys)
        .agg(*agg_exprs)
    )


def prune_to_matching_days(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Filter a large table to the ``ts`` dates present in ``reference_df``, before joining the two on ``ts``.

    Range predicates on the raw column let the scan skip files for other dates.
    """
    if is_broadcastable(df):
        return df
    days = {
        row[0] for row in reference_df.select(day_of(col("ts"))).distinct().collect()
    }
    one_day = timedelta(days=1)
    start_dates, end_dates = (
        sorted(day for day in days if day + step not in days)
        for step in (-one_day, one_day)
    )
    return df.filter(
        _in_date_ranges(list(zip(start_dates, end_dates))) if days else lit(False)
    )


def upsert_by(keys: Sequence[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return a merge function that upserts rows, replacing existing rows with the same non-null keys."""

    def upsert(existing, updates):
        return existing.join(updates, list(keys), "left_anti").unionByName(updates)

    return upsert


def is_broadcastable(df: DataFrame, num_splits: int = 1) -> bool:
    """Whether Spark's size estimate, per share of the table, is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold * num_splits


def sample_keys(df: DataFrame) -> DataFrame:
    return df.sample(KEY_SAMPLE_FRACTION, seed=0)


def find_hot_keys(
    sample: DataFrame, keys: Sequence[Column | str], num_partitions: int | None = None
) -> dict[int, int]:
    """Return the salt count, by key hash, for each key that fills more than half a shuffle partition.

    At most two keys per partition can be that large, so the ``limit`` never drops a hot key.
    """
    max_hot_keys = 2 * (num_partitions or get_shuffle_partitions(sample.sparkSession))
    counts = (
        sample.select(xxhash64(*keys).alias("key_hash"))
        .rollup("key_hash")
        .agg(count("*").alias("n"))
    )
    top_counts = {
        row.key_hash: row.n
        for row in counts.orderBy(desc("n")).limit(max_hot_keys + 1).collect()
    }
    rows_per_salt = top_counts.pop(None, 0) / max_hot_keys
    return {
        key: math.ceil(n / rows_per_salt)
        for key, n in top_counts.items()
        if n > max(rows_per_salt, MIN_HOT_SAMPLE_ROWS)
    }


def _in_date_ranges(date_ranges: Sequence[tuple[date, date]]) -> Column:
    """Build a balanced predicate tree that checks whether ``ts`` is in any of the inclusive date ranges."""
    if len(date_ranges) > 1:
        return _in_date_ranges(date_ranges[::2]) | _in_date_ranges(date_ranges[1::2])
    ((start, end),) = date_ranges
    return col("ts").between(
        timestamp_ntz_lit(datetime.combine(start, time.min)),
        timestamp_ntz_lit(datetime.combine(end, time.max)),
    )
