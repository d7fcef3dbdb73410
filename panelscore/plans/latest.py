"""The last row of each key."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelscore.functions.columns import alias_columns, named
from panelscore.plans.parcels import (
    PARTITION_COLUMN,
    PartitionLabels,
    pack_rows,
    make_unpacker,
)
from panelscore.plans.skew import HotKeyDetector


def get_latest_records(
    rows: DataFrame, key: Sequence[str], order: str = "seq", **also: Column
) -> DataFrame:
    """Keep each key's row with the greatest ``order``. Rows that tie must be copies.

    ``also`` names aggregates over all the key's rows, to add as columns or to replace ones.

    As an aggregate this thins out a much-repeated key before the shuffle, and columns that nobody
    reads afterwards are never scanned.
    """
    kept = {
        name: F.max_by(named(name), order) for name in rows.columns if name not in key
    }
    names = dict.fromkeys([*rows.columns, *also])
    return (
        rows.groupBy(*key).agg(*alias_columns(kept | also)).select(*map(named, names))
    )


def get_latest_records_packed(
    rows: DataFrame, probe: HotKeyDetector, key: Sequence[str], order: str = "seq"
) -> DataFrame:
    """``latest`` for many rows without nulls, in one compact shuffle of all their columns.

    Each partition comes out sorted by the key, and only hot values of the key's first column lie
    in several. A much-repeated key is thinned out before the shuffle here too.
    """
    first, *others = key
    plain = {name: f"column_{at}" for at, name in enumerate(rows.columns)}
    parts = PartitionLabels.for_rows(rows.sparkSession, probe.row_count())
    unpack = make_unpacker()

    def last(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by(
            [(plain[one], "ascending") for one in (*key, order)]
        )
        columns = (table[plain[name]] for name in key)
        changes = [
            pc.not_equal(column[1:], column[:-1]).to_numpy() for column in columns
        ]
        return table.filter(np.append(np.any(changes, axis=0), True))

    part = parts.by(first, probe.hot_keys([first]).shard_by(*others))
    dealt = rows.select("*", part).toDF(*plain.values(), PARTITION_COLUMN)
    sent = parts.grouped(pack_rows(dealt, last))
    kept = sent.applyInArrow(
        lambda parcels: last(unpack(parcels)), dealt.drop(PARTITION_COLUMN).schema
    )
    return kept.toDF(*rows.columns)
