"""Table changes expressed as joins: upserts, update-only writes and guards.

Parquet tables cannot be updated in place, so every change is computed as a
new DataFrame from the current target and the source; ``sinks.publish``
then writes it as a new version. All functions are lazy.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_MATCH = "__matched"
_ROW = "__row"
_COUNT = "__count"


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail before touching any target when ``df`` holds no row.

    ``isEmpty`` stops at the first row found, so on the filtered input of a
    snapshot this costs far less than the snapshot itself.
    """
    if df.isEmpty():
        raise ValueError(f"{what} is empty; the previous version is kept")
    return df


def require_columns(columns: Sequence[str], required: Sequence[str], what: str) -> None:
    """Fail naming every required column that ``columns`` lacks."""
    missing = [c for c in required if c not in set(columns)]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")


def conform_to(
    df: DataFrame, schema: StructType, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Align ``df`` to a target schema by column name.

    Columns the target lacks are dropped, the rest are cast to the target
    type, and target columns ``df`` lacks become the given default or NULL.
    """
    defaults = defaults or {}
    have = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in have:
            value = F.col(field.name)
        else:
            value = F.lit(defaults.get(field.name))
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def last_per_key(
    source: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None
) -> DataFrame:
    """One row per key: the greatest by ``order_by``; without an order a repeated key fails.

    A single aggregation with partial (map-side) combining, so a hot key does
    not gather its rows in one task.
    """
    order_by = list(order_by or [])
    value_cols = [c for c in source.columns if c not in keys and c not in order_by]
    packed = F.struct(
        *[F.col(c).alias(f"__order{i}") for i, c in enumerate(order_by)],
        *[F.col(c) for c in value_cols],
    )
    grouped = source.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(_COUNT), F.max(packed).alias(_ROW)
    )
    row = F.col(_ROW)
    if not order_by:
        row = F.when(
            F.col(_COUNT) > 1,
            F.raise_error(F.lit(f"repeated key in upsert source on {', '.join(keys)}")),
        ).otherwise(row)
    return grouped.select(*keys, *[row.getField(c).alias(c) for c in value_cols])


def upsert_whole_row(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] | None = None,
    defaults: Mapping[str, object] | None = None,
    unique_source: bool = False,
) -> DataFrame:
    """Insert new keys and replace every non-key column of matched keys.

    Target columns the source lacks take ``defaults`` (NULL otherwise); a
    NULL source value overwrites. Nothing is deleted and NULL keys never
    match. Repeated source keys fail unless ``order_by`` picks the last row;
    pass ``unique_source`` when the source is already one row per key.

    One full outer join on the keys with a match marker: the source plan is
    evaluated once, and each side is shuffled (or broadcast) once.
    """
    if not unique_source:
        source = last_per_key(source, keys, order_by)
    src = conform_to(source, target.schema, defaults).withColumn(_MATCH, F.lit(True))
    joined = target.alias("t").join(src.alias("s"), on=list(keys), how="full_outer")
    cols = []
    for field in target.schema.fields:
        name = field.name
        if name in keys:
            cols.append(F.col(name))
        else:
            cols.append(
                F.when(F.col(f"s.{_MATCH}"), F.col(f"s.{name}"))
                .otherwise(F.col(f"t.{name}"))
                .alias(name)
            )
    return joined.select(*cols)


def upsert_supplied_columns(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Insert new keys and overwrite only the columns the source supplies.

    Matched rows keep every column the source lacks; inserted rows have NULL
    there. The greatest row by ``order_by`` wins per key.
    """
    supplied = [c for c in source.columns if c in target.columns and c not in keys]
    src = last_per_key(source.select(*keys, *supplied, *(order_by or [])), keys, order_by)
    src = src.select(*keys, *supplied).withColumn(_MATCH, F.lit(True))
    joined = target.alias("t").join(src.alias("s"), on=list(keys), how="full_outer")
    cols: list[Column] = []
    for field in target.schema.fields:
        name = field.name
        if name in keys:
            value = F.col(name)
        elif name in supplied:
            value = F.when(F.col(f"s.{_MATCH}"), F.col(f"s.{name}")).otherwise(F.col(f"t.{name}"))
        else:
            value = F.col(f"t.{name}")
        cols.append(value.cast(field.dataType).alias(name))
    return joined.select(*cols)


def update_matched(
    target: DataFrame, source: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Set ``columns`` on target rows whose key the source holds; never insert.

    ``source`` must hold one row per key. A marker column tells a matched
    NULL (which overwrites) from no match (which keeps the old value).
    """
    src = source.select(*keys, *columns).withColumn(_MATCH, F.lit(True))
    joined = target.alias("t").join(src.alias("s"), on=list(keys), how="left")
    cols = []
    for name in target.columns:
        if name in keys:
            cols.append(F.col(name))
        elif name in columns:
            cols.append(
                F.when(F.col(f"s.{_MATCH}"), F.col(f"s.{name}"))
                .otherwise(F.col(f"t.{name}"))
                .alias(name)
            )
        else:
            cols.append(F.col(f"t.{name}"))
    return joined.select(*cols)
