"""Upsert building blocks as DataFrame operators.

An upsert by key is composed from four steps, each usable on its own:

* ``latest_per_key``  keeps the last input row of each key (greatest ordering
  tuple).  It is a grouped ``max`` over a struct, so Spark combines rows map-side
  before the shuffle and a hot key never lands whole in one task.
* ``classify``        tells, per kept key, how many target rows it will update
  (0 means it will be inserted).
* ``upsert_frame``    the target after the upsert: a left join on the key that
  replaces the supplied columns of every matching target row (NULLs included)
  and keeps the other columns, plus an anti join that adds unmatched input rows.
* ``align_columns``   matches input columns to a target schema by name, ignoring
  case and order, and rejects unknown columns.

Nothing is deleted, a key repeated in the target updates every repeat, and
running the same upsert twice gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MATCHED = "_rb_matched"
INSERTED = "_rb_inserted"


def resolve(columns: Sequence[str], name: str) -> str:
    """The column of ``columns`` equal to ``name`` ignoring case; KeyError if none."""
    exact = [c for c in columns if c == name]
    if exact:
        return exact[0]
    folded = [c for c in columns if c.lower() == name.lower()]
    if not folded:
        raise KeyError(f"column {name!r} not found among {list(columns)}")
    return folded[0]


def reject_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is not NULL; NULL keys cannot be matched or inserted."""
    return df.where(F.col(resolve(df.columns, key)).isNotNull())


def latest_per_key(df: DataFrame, key: str | Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` tuple.

    Ties on the whole ordering tuple are broken by the remaining columns, so the
    choice never depends on partitioning; exact copies collapse to one row.
    """
    keys = [key] if isinstance(key, str) else list(key)
    keys = [resolve(df.columns, k) for k in keys]
    order = [resolve(df.columns, c) for c in order_by]
    order = list(dict.fromkeys(c for c in order if c not in keys))
    payload = [c for c in df.columns if c not in keys and c not in order]
    ranked = F.struct(
        *[F.col(c).alias(f"_rb_o{i}") for i, c in enumerate(order)],
        *[F.col(c) for c in payload],
    )
    best = df.groupBy(*keys).agg(F.max(ranked).alias("_rb_best"))
    picked = [F.col(f"_rb_best._rb_o{i}").alias(c) for i, c in enumerate(order)]
    return best.select(*keys, *picked, *[F.col(f"_rb_best.{c}").alias(c) for c in payload]).select(df.columns)


def classify(latest: DataFrame, target: DataFrame, key: str, target_key: str | None = None) -> DataFrame:
    """Kept keys with ``target_rows`` (matching target rows) and ``action``.

    The target is reduced to a count per key first, so only one row per target
    key crosses the shuffle, however often the target repeats a key.
    """
    key = resolve(latest.columns, key)
    target_key = resolve(target.columns, target_key or key)
    counts = target.groupBy(F.col(target_key).alias(key)).agg(F.count(F.lit(1)).alias("target_rows"))
    joined = latest.join(counts, on=key, how="left")
    rows = F.coalesce(F.col("target_rows"), F.lit(0)).cast("bigint")
    return joined.withColumn("target_rows", rows).withColumn(
        "action", F.when(rows > 0, F.lit("update")).otherwise(F.lit("insert"))
    )


def collated(kind: T.DataType | None) -> bool:
    """Whether values of this type can be equal without being the same text."""
    return isinstance(kind, T.StringType) and not kind.isUTF8BinaryCollation()


def declared_default(f: T.StructField) -> Column:
    """What a new row holds in a column that its input lacks: the declared default, or NULL."""
    sql = f.metadata.get("CURRENT_DEFAULT")
    return (F.lit(None) if sql is None else F.expr(sql)).cast(f.dataType)


def check_key_cast(df: DataFrame, key: str, target_type: T.DataType) -> DataFrame:
    """Cast the key to the target's key type, failing the job if a value would change.

    A rounded or truncated key would update the wrong row, so such a value stops
    the write inside the tasks (before any commit) instead of being loaded.
    """
    key = resolve(df.columns, key)
    source_type = df.schema[key].dataType
    if source_type == target_type:
        return df
    if isinstance(source_type, T.StringType) and isinstance(target_type, T.StringType):
        return df.withColumn(key, F.col(key).cast(target_type))  # another collation, the same text
    cast = F.col(key).try_cast(target_type)
    back = cast.try_cast(source_type)
    changed = F.col(key).isNotNull() & (cast.isNull() | ~back.eqNullSafe(F.col(key)))
    guarded = F.when(
        changed,
        F.raise_error(F.concat(F.lit(f"key {key} changes value when cast to {target_type.simpleString()}: "),
                               F.col(key).cast("string"))),
    ).otherwise(cast)
    return df.withColumn(key, guarded.cast(target_type))


def align_columns(df: DataFrame, target_schema: T.StructType, *, fill_missing: bool = False) -> DataFrame:
    """Rename and cast input columns to the target's by name, ignoring case and order.

    Unknown input columns raise ``ValueError`` naming them.  Target columns the input
    lacks are left out (they take their defaults on insert and are untouched on
    update), or added with their declared defaults when ``fill_missing`` is set.
    """
    names = [f.name for f in target_schema.fields]
    unknown, picked = [], {}
    for c in df.columns:
        try:
            picked[resolve(names, c)] = c
        except KeyError:
            unknown.append(c)
    if unknown:
        raise ValueError(f"input columns not in the target: {unknown}")
    cols = []
    for f in target_schema.fields:
        if f.name in picked:
            source = df.schema[picked[f.name]].dataType
            c = F.col(picked[f.name])
            cols.append((c if source == f.dataType else c.cast(f.dataType)).alias(f.name))
        elif fill_missing:
            cols.append(declared_default(f).alias(f.name))
    return df.select(cols)


def unwritable_columns(schema: T.StructType, *, arrays_supported: bool = False) -> list[str]:
    """Columns whose type no target database stores (maps, structs, intervals).

    Arrays count as unwritable unless the target database stores them.
    """
    bad = []
    for f in schema.fields:
        t = f.dataType
        if isinstance(t, (T.MapType, T.StructType, T.DayTimeIntervalType,
                          T.YearMonthIntervalType, T.CalendarIntervalType)):
            bad.append(f"{f.name} {t.simpleString()}")
        elif isinstance(t, T.ArrayType) and (
            not arrays_supported or isinstance(t.elementType, (T.ArrayType, T.MapType, T.StructType))
        ):
            bad.append(f"{f.name} {t.simpleString()}")
        elif isinstance(t, T.VariantType):
            bad.append(f"{f.name} {t.simpleString()}")
    return bad


def check_writable(schema: T.StructType, *, arrays_supported: bool = False) -> None:
    bad = unwritable_columns(schema, arrays_supported=arrays_supported)
    if bad:
        raise TypeError(f"columns of unwritable types: {', '.join(bad)}")


def upsert_frame(
    target: DataFrame,
    latest: DataFrame,
    key: str,
    *,
    stamp_column: str | None = None,
    stamp: Column | None = None,
    with_flags: bool = False,
) -> DataFrame:
    """The target after upserting ``latest`` (one row per key) by ``key``.

    ``latest`` must already be aligned to the target's column names.  Matching
    target rows get every supplied column replaced, NULLs included; other columns
    keep their values.  Where the key's collation ignores case, matching rows take the
    input's spelling of it.  Unmatched input rows are added with the declared defaults
    (NULL if none) in the other columns.  ``stamp_column`` (a target column) is set to ``stamp`` on every touched
    row.  With ``with_flags`` the result also carries boolean ``_rb_matched`` and
    ``_rb_inserted`` columns for counting.
    """
    tkey = resolve(target.columns, key)
    lkey = resolve(latest.columns, key)
    supplied = [resolve(target.columns, c) for c in latest.columns if c != lkey]
    src = latest.select(
        F.col(lkey).alias(tkey),
        F.col(lkey).alias(f"_rb_s_{tkey}"),
        *[F.col(c).alias(f"_rb_s_{resolve(target.columns, c)}") for c in latest.columns if c != lkey],
        F.lit(True).alias("_rb_s"),
    )
    stamp_name = (resolve(target.columns, stamp_column)
                  if stamp_column is not None and stamp is not None else None)
    # Target rows stream through a left join; only the input's single row per key
    # is buffered, so a key repeated across much of the target stays cheap, and
    # adaptive execution can split such a key's partition.
    updated = target.join(src, on=tkey, how="left")
    touched = F.col("_rb_s").isNotNull()
    out = []
    for f in target.schema.fields:
        c = f.name
        if c in supplied or (c == tkey and collated(f.dataType)):
            out.append(F.when(touched, F.col(f"_rb_s_{c}")).otherwise(F.col(c)).cast(f.dataType).alias(c))
        elif c == stamp_name:
            out.append(F.when(touched, stamp).otherwise(F.col(c)).cast(f.dataType).alias(c))
        else:
            out.append(F.col(c))  # the key, too: matching keys are the same
    if with_flags:
        out += [touched.alias(MATCHED), F.lit(False).alias(INSERTED)]
    # New keys: input rows whose key the target lacks (target keys are
    # de-duplicated map-side first, so the anti join is one row per key on both sides).
    target_keys = target.select(tkey).distinct()
    fresh = src.join(target_keys, on=tkey, how="left_anti")
    ins = []
    for f in target.schema.fields:
        c = f.name
        if c == tkey:
            ins.append(F.col(tkey).cast(f.dataType).alias(c))
        elif c in supplied:
            ins.append(F.col(f"_rb_s_{c}").cast(f.dataType).alias(c))
        elif c == stamp_name:
            ins.append(stamp.cast(f.dataType).alias(c))
        else:
            ins.append(declared_default(f).alias(c))
    if with_flags:
        ins += [F.lit(False).alias(MATCHED), F.lit(True).alias(INSERTED)]
    return updated.select(out).unionByName(fresh.select(ins))


def upsert_counts(flagged: DataFrame) -> list[Column]:
    """Aggregates over a flagged ``upsert_frame`` result: updated target rows, inserted keys."""
    return [
        F.sum(F.col(MATCHED).cast("long")).alias("target_rows_updated"),
        F.sum(F.col(INSERTED).cast("long")).alias("keys_inserted"),
    ]
