"""Fact builds: labels replaced by dimension keys, plus a dense row id."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from stellata.functions.frames import add_audit_columns
from stellata.functions.text import ColumnLike, col
from stellata.operators.keys import dense_ids
from stellata.operators.lookups import Lookup, apply_lookups


def build_fact(
    landing: DataFrame,
    lookups: Sequence[Lookup],
    columns: Sequence[tuple[str, ColumnLike]],
    id_col: str | None = "ids",
    audit: str | None = None,
    load_ts: datetime | None = None,
) -> DataFrame:
    """Join ``landing`` through ``lookups``, project ``columns`` in order, add ids.

    ``columns`` is ``[(output name, column or expression)]`` and may name the
    lookups' key columns. ``id_col`` gets 1..n in an unspecified order (no
    shuffle); pass ``None`` to skip it, e.g. when only counting rows.
    ``audit`` adds ``load_timestamp`` and ``source_system`` last.
    """
    keyed = apply_lookups(landing, lookups)
    fact = keyed.select([col(src).alias(name) for name, src in columns])
    if id_col is not None:
        fact = dense_ids(fact, id_col)
    if audit is not None:
        fact = add_audit_columns(fact, audit, load_ts)
    return fact
