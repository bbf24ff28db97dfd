"""Column expressions shared by the jobs. All are built-in Spark SQL functions, so
they stay inside whole-stage code generation and need no Python at run time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Split labels used by the rating jobs.
HOLDOUT_SPLITS = ("train", "test")
THREE_WAY_SPLITS = ("train", "validation", "test", "unused")


def ts_bucket(ts: Column) -> Column:
    """Last decimal digit of a timestamp, truncated toward zero: 1234 -> 4, -13 -> -3.

    Spark's ``%`` keeps the sign of the dividend (unlike ``pmod``), so a negative
    timestamp lands in a bucket <= 0. Null stays null.
    """
    return ts % F.lit(10)


def usable_rating(rating: Column, ts: Column) -> Column:
    """A rating is usable when both its value and its timestamp are present."""
    return rating.isNotNull() & ts.isNotNull()


def holdout_split(bucket: Column) -> Column:
    """About 70/30: buckets below 7 (negative ones included) train, the rest test."""
    return F.when(bucket < 7, F.lit("train")).otherwise(F.lit("test"))


def three_way_split(bucket: Column, test_from: int = 9) -> Column:
    """Train below 6, validation 6 and 7, test from ``test_from`` on.

    With the default 9, bucket 8 is deliberately left 'unused' (the search's own
    rule); ``test_from=8`` gives a 60/20/20 split with nothing unused.
    """
    if test_from not in (8, 9):
        raise ValueError("test_from must be 8 or 9")
    return (F.when(bucket < 6, F.lit("train"))
            .when(bucket <= 7, F.lit("validation"))
            .when(bucket >= test_from, F.lit("test"))
            .otherwise(F.lit("unused")))


def keyed_number(key: Column, seed: int = 11) -> Column:
    """The first 8 hex digits of ``md5("<seed>:<key>")`` as an unsigned 32-bit integer.

    A row's value depends on its key alone, so a split built on it survives any
    repartitioning or re-execution.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def keyed_unit(key: Column, seed: int = 11) -> Column:
    """``keyed_number`` mapped to [0, 1)."""
    return keyed_number(key, seed) / F.lit(4294967296.0)


def keyed_split(key: Column, train_weight: float = 0.6, test_weight: float = 0.4,
                seed: int = 11) -> Column:
    """'train' when the keyed unit value is below the normalised train weight, else 'test'."""
    if train_weight < 0 or test_weight < 0 or train_weight + test_weight <= 0:
        raise ValueError("split weights must be non-negative with a positive sum")
    threshold = train_weight / (train_weight + test_weight)
    return F.when(keyed_unit(key, seed) < F.lit(threshold), F.lit("train")).otherwise(F.lit("test"))


def array_dot(left: Column, right: Column) -> Column:
    """Dot product of two numeric arrays, each element widened to double first.

    Null when either array is null or an element pair multiplies to null.
    """
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def all_finite(values: Column) -> Column:
    """True when every element of a double array is non-null and finite."""
    return F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x)
                    & (F.abs(x) != F.lit(float("inf"))))


def is_finite(x: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def stack_rows(labels: Sequence[str], label_col: str, value_cols: Sequence[Sequence[Column]],
               value_names: Sequence[str]) -> Column:
    """Unpivot one wide row into ``len(labels)`` rows via the ``stack`` generator.

    ``value_cols[i]`` holds the columns for ``labels[i]`` in ``value_names`` order.
    """
    args: list[Column] = [F.lit(len(labels))]
    for label, cols in zip(labels, value_cols):
        args.append(F.lit(label))
        args.extend(cols)
    return F.stack(*args).alias(label_col, *value_names)
