"""Star lookups: swap labels for dimension keys with equi-joins.

Each lookup projects its dimension to two uniquely named columns before the
join, so many lookups against the same or reused frames never collide.
Dimensions are broadcast only when their measured row count is bounded
(``sizing.BROADCAST_MAX_ROWS``); larger ones are joined by a salted shuffle,
so one label holding a large share of the fact rows never fills one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellata.functions.text import ColumnLike, col, split_values
from stellata.operators.dimensions import UNKNOWN_KEY, Dimension
from stellata.operators.sizing import BROADCAST_MAX_ROWS

Normaliser = Callable[[Column], Column]


@dataclass(frozen=True)
class Lookup:
    """One label-to-key lookup of a fact build.

    ``value``: the fact-side label column or expression.
    ``dim``: the dimension; ``label`` overrides the dimension column matched.
    ``out``: name of the key column added to the fact.
    ``normalise``: applied to both sides before comparing (e.g. trim and upper).
    ``on_miss``: ``None`` for a strict lookup (unmatched rows drop), else the
    key given to unmatched rows (a lenient lookup).
    ``null_safe``: NULL matches a NULL label when true.
    """

    value: ColumnLike
    dim: Dimension
    out: str
    label: str | None = None
    normalise: Normaliser | None = None
    on_miss: int | None = None
    null_safe: bool = False


# Buckets a label is spread over when a dimension is too large to broadcast.
SALT_BUCKETS = 16


def _apply(df: DataFrame, lk: Lookup, idx: int, broadcast_limit: int, salt_buckets: int) -> DataFrame:
    label = lk.label or lk.dim.label
    lab, key = f"__lab{idx}", f"__key{idx}"
    right_label = F.col(label)
    if lk.normalise is not None:
        right_label = lk.normalise(right_label)
    right = lk.dim.frame.select(right_label.alias(lab), F.col(lk.dim.key).alias(key))
    left_value = col(lk.value)
    if lk.normalise is not None:
        left_value = lk.normalise(left_value)
    cond = left_value.eqNullSafe(F.col(lab)) if lk.null_safe else left_value == F.col(lab)
    how = "inner" if lk.on_miss is None else "left"
    key_col = F.col(key) if lk.on_miss is None else F.coalesce(F.col(key), F.lit(lk.on_miss))
    if lk.dim.rows <= broadcast_limit:
        joined = df.join(F.broadcast(right), cond, how)
        return joined.withColumn(lk.out, key_col.cast("long")).drop(lab, key)
    # Shuffle join: salt fact rows by a hash of the whole row and repeat each
    # member once per salt, so a label held by many rows spreads over
    # ``salt_buckets`` tasks instead of one.
    left_salt, right_salt = f"__salt{idx}", f"__rsalt{idx}"
    salted = df.withColumn(left_salt, F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets)))
    repeated = right.withColumn(right_salt, F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)).cast("array<long>")))
    joined = salted.join(repeated, cond & (F.col(left_salt) == F.col(right_salt)), how)
    return joined.withColumn(lk.out, key_col.cast("long")).drop(lab, key, left_salt, right_salt)


def apply_lookups(
    df: DataFrame,
    lookups: Sequence[Lookup],
    broadcast_limit: int = BROADCAST_MAX_ROWS,
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Chain the lookups; each adds its ``out`` key column.

    A dimension within ``broadcast_limit`` rows is broadcast; a larger one is
    joined by shuffle with salting (see ``SALT_BUCKETS``).
    """
    for i, lk in enumerate(lookups):
        df = _apply(df, lk, i, broadcast_limit, salt_buckets)
    return df


def strict_lookup(df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Inner star join: unmatched and NULL labels drop the row."""
    return apply_lookups(df, [Lookup(lk.value, lk.dim, lk.out, lk.label, lk.normalise, None, lk.null_safe) for lk in lookups])


def lenient_lookup(
    df: DataFrame, lookups: Sequence[Lookup], unknown: int = UNKNOWN_KEY
) -> DataFrame:
    """Left star join: a miss gets the ``unknown`` key."""
    return apply_lookups(
        df, [Lookup(lk.value, lk.dim, lk.out, lk.label, lk.normalise, unknown, lk.null_safe) for lk in lookups]
    )


def normalized_join(
    left: DataFrame,
    right: DataFrame,
    left_col: str,
    right_col: str,
    norm_left: Normaliser,
    norm_right: Normaliser,
    how: str = "inner",
) -> DataFrame:
    """Equi-join on folded text; still a hash join since both sides are expressions."""
    return left.join(right, norm_left(left[left_col]) == norm_right(right[right_col]), how)


def anti_lookup(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``df`` with no partner in ``other``."""
    return df.join(other.select(*on), list(on), "left_anti")


def null_safe_join(
    a: DataFrame,
    b: DataFrame,
    keys: Sequence[str],
    null_safe: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Composite join: ``=`` on ``keys`` and ``<=>`` on ``null_safe`` columns."""
    cond = None
    for k in keys:
        term = a[k] == b[k]
        cond = term if cond is None else cond & term
    for k in null_safe:
        term = a[k].eqNullSafe(b[k])
        cond = term if cond is None else cond & term
    return a.join(b, cond, how)


def role_playing_lookup(
    df: DataFrame,
    dim: Dimension,
    roles: Sequence[tuple[ColumnLike, str]],
    on_miss: int | None = UNKNOWN_KEY,
) -> DataFrame:
    """Join one dimension once per role: ``roles`` is ``[(value, out_key), ...]``."""
    return apply_lookups(df, [Lookup(v, dim, out, on_miss=on_miss) for v, out in roles])


def explode_multivalue(df: DataFrame, column: str, sep: str = ",", out: str = "token") -> DataFrame:
    """One row per token; NULL or empty input yields one NULL token."""
    return df.withColumn(out, F.explode_outer(split_values(F.nullif(F.col(column), F.lit("")), sep)))
