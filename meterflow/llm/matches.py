"""Column expressions that find regex matches and their offsets without leaving the JVM.

All helpers are subquadratic in the number of matches, so they scale to long texts with many matches.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    concat,
    flatten,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a cumulative sum, doubling the stride at each step."""

    def scan_step(acc, level):
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc,
            lambda value, i: when(
                i >= stride, combine(get(acc, i - stride), value)
            ).otherwise(value),
        )

    def scan(array):
        levels = sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))
        return aggregate(levels, array, scan_step)

    return let(values, scan)


def find_all(
    text: Column, pattern: Column, length_fn: Callable[[Column], Column] = length
) -> Column:
    """Return the leftmost non-overlapping matches, or null if there are none.

    Each match has its ``value``, its ``start`` and exclusive ``end`` as measured by ``length_fn``, and the text
    ``before`` and ``after`` it up to the adjacent matches. The pattern must not match the empty string.
    """

    def add_offsets(values, gaps):
        def build_match(end, i):
            fields = {
                "start": end - length_fn(values[i]),
                "end": end,
                "value": values[i],
            }
            return record(**fields, before=gaps[i], after=gaps[i + 1])

        segment_lengths = transform(
            values, lambda value, i: length_fn(gaps[i]) + length_fn(value)
        )
        return transform(
            prefix_scan(segment_lengths, lambda left, right: left + right), build_match
        )

    def build_matches(values):
        return when(
            size(values) > 0,
            let(split(text, pattern), lambda gaps: add_offsets(values, gaps)),
        )

    return let(regexp_extract_all(text, pattern, 0), build_matches)


def running_max_ends(spans: Column) -> Column:
    """Return the maximum ``end`` preceding each span (0 for the first), followed by the overall maximum."""
    return prefix_scan(concat(F.array(lit(0)), spans["end"]), greatest)


def flatten_non_null(arrays: Column) -> Column:
    """Flatten an array of arrays, skipping null inner arrays."""
    return flatten(F.filter(arrays, lambda array: array.isNotNull()))


def record(**fields: Column) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])
