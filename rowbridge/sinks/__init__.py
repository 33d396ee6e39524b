"""Write a DataFrame to a target in one of the five save modes.

``write_table(spark, df, writer)`` loads a JDBC table (``writer.url``), a table of
the session's catalog (``writer.db_table`` without ``url``) or a folder of files with
a commit log (only ``writer.path``), and returns a ``WriteResult`` with the
row counts of the run.  Modes:

* ``append``        add every row, keeping duplicates; an existing target is
                    matched by column name, ignoring order and case.
* ``overwrite``     drop and recreate the target with the input's schema; with
                    ``truncate`` keep the target's definition and replace rows.
* ``errorifexists`` fail, writing nothing, when the target exists.
* ``ignore``        do nothing when the target exists.
* ``update``        upsert by ``updateUniqueKey``: NULL keys are rejected, the
                    input is reduced to the last row per key across all
                    partitions, matching target rows get the supplied columns
                    replaced and the rest is inserted, all in one commit.

Every mode creates a missing target from the input's schema.  For a database
target, columns of types it cannot store (maps, structs, intervals, and arrays
outside PostgreSQL) are rejected, by name, before anything is written.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowbridge.operators import merge
from rowbridge.session import shared_dir
from rowbridge.sinks import catalog, jdbc
from rowbridge.sinks.filetable import FileTable
from rowbridge.spec import WriterSpec


class TargetExists(RuntimeError):
    """The target exists and the mode forbids writing to it."""


@dataclass
class WriteResult:
    target: str
    mode: str
    rows_in: int = 0
    rows_rejected: int = 0
    rows_written: int = 0
    keys_kept: int | None = None
    keys_updated: int | None = None
    keys_inserted: int | None = None
    target_rows_updated: int | None = None
    succeeded: bool = False
    error: str | None = None
    extra: dict = field(default_factory=dict)

    def as_row(self) -> dict:
        return asdict(self)


def target_name(w: WriterSpec) -> str:
    if catalog.is_catalog_table(w):
        return w.db_table
    return w.path if w.path else f"{jdbc.database_of(w.url)}:{w.db_table}"


def arrays_supported(w: WriterSpec) -> bool:
    if w.arrays_supported is not None:
        return w.arrays_supported
    if not w.url:
        return True
    return jdbc.database_of(w.url) == "postgresql"


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def write_table(
    spark: SparkSession,
    df: DataFrame,
    w: WriterSpec,
    *,
    stamp: Column | None = None,
    stamp_column: str | None = None,
    materialize_input: bool = False,
    extra_commit: dict | None = None,
) -> WriteResult:
    """Load ``df`` into the writer's target and report what was written.

    On failure the exception is re-raised with the run's ``WriteResult``
    (``succeeded`` false, counts known so far) attached as ``write_result``.

    ``stamp``/``stamp_column`` set a load-time column on rows an upsert touches.
    ``materialize_input`` saves the input to the shared checkpoint folder first,
    for jobs whose input reads the table being replaced.
    """
    result = WriteResult(target=target_name(w), mode=w.save_mode)
    try:
        if w.url or w.arrays_supported is not None:
            # Warehouse files store every Spark type; databases do not, nor may a warehouse
            # table that says which database's types it is held to.
            merge.check_writable(df.schema, arrays_supported=arrays_supported(w))
        if materialize_input:
            shared_dir(spark)
            df = df.checkpoint(eager=True)
        if catalog.is_catalog_table(w):
            _write_catalog(spark, df, w, result, stamp, stamp_column)
        elif w.path:
            _write_files(spark, df, w, result, stamp, stamp_column, extra_commit)
        else:
            _write_jdbc(spark, df, w, result)
        result.succeeded = True
        return result
    except Exception as exc:
        result.succeeded = False
        result.error = f"{type(exc).__name__}: {exc}"
        # The failed run's report travels with the error, counts taken so far included.
        exc.write_result = result
        raise


def _upsert_input(df: DataFrame, w: WriterSpec, target_schema, result: WriteResult):
    """Reject NULL keys, align to the target, check the key cast, keep the last row per key."""
    if not w.update_unique_key:
        raise ValueError("update mode needs updateUniqueKey")
    counted = Observation("upsert_input")
    key_in = merge.resolve(df.columns, w.update_unique_key)
    df = df.observe(counted, F.count(F.lit(1)).alias("rows_in"),
                    F.sum(F.col(key_in).isNull().cast("long")).alias("rows_rejected"))
    kept = merge.reject_null_keys(df, key_in)
    order = [merge.resolve(kept.columns, c) for c in w.order_by]
    if not order:
        # Without an ordering column the input's own order decides "last".
        kept = kept.withColumn("_rb_pos", F.monotonically_increasing_id())
        order = ["_rb_pos"]
    key_type = None if target_schema is None else target_schema[merge.resolve(target_schema.names, w.update_unique_key)].dataType
    if not merge.collated(key_type) and w.key_collation:
        key_type = T.StringType(w.key_collation)
    if merge.collated(key_type):
        # Spellings that the target takes for one key compete for its row; the last one's stays.
        latest = merge.latest_per_key(kept.withColumn("_rb_key", F.col(key_in).cast(key_type)), "_rb_key", order).drop("_rb_key", "_rb_pos")
    else:
        latest = merge.latest_per_key(kept, key_in, order).drop("_rb_pos")
    if target_schema is not None:
        # Ordering columns only decide which row is last; they load only if the target has them.
        lower = {n.lower() for n in target_schema.names}
        latest = latest.drop(*[c for c in order if c.lower() not in lower and c != key_in])
        key_t = merge.resolve(target_schema.names, w.update_unique_key)
        latest = merge.check_key_cast(latest, key_in, target_schema[key_t].dataType)
        latest = merge.align_columns(latest, target_schema)
    kept_obs = Observation("upsert_kept")
    latest = latest.observe(kept_obs, F.count(F.lit(1)).alias("keys_kept"))
    return latest, counted, kept_obs


def _finish_counts(result: WriteResult, counted: Observation, kept_obs: Observation) -> None:
    got = counted.get
    result.rows_in = int(got.get("rows_in") or 0)
    result.rows_rejected = int(got.get("rows_rejected") or 0)
    result.keys_kept = int(kept_obs.get.get("keys_kept") or 0)


def touched_files(target: DataFrame, latest: DataFrame, key: str) -> list[str]:
    """The target's data files holding at least one key of ``latest``.

    Only the key column and each row's file name are read, and the list that
    reaches the driver is bounded by the table's file count.
    """
    rows = (target.select(key, F.col("_metadata.file_path").alias("_rb_file"))
            .join(latest.select(F.col(merge.resolve(latest.columns, key)).alias(key)), on=key, how="left_semi")
            .select("_rb_file").distinct().collect())
    return sorted(FileTable.relative_file(r[0]) for r in rows)


def _write_catalog(spark, df, w, result, stamp, stamp_column) -> None:
    """Load a table of the session's catalog; an upsert joins into a new folder of files."""
    mode, exists = w.save_mode, spark.catalog.tableExists(w.db_table)
    if exists and mode == "errorifexists":
        raise TargetExists(f"target {w.db_table} already exists")
    if exists and mode == "ignore":
        return
    target = spark.table(w.db_table) if exists else None
    if mode == "update":
        latest, counted, kept_obs = _upsert_input(df, w, target.schema if exists else None, result)
        # Read more than once from here on, so kept in the shared folder; this also settles the counts.
        shared_dir(spark)
        df = latest.checkpoint(eager=True)
        _finish_counts(result, counted, kept_obs)
    if mode == "update" and exists:
        merged = merge.upsert_frame(target, df, w.update_unique_key, stamp_column=stamp_column, stamp=stamp, with_flags=True)
        flags = Observation("upsert_flags")
        catalog.replace_rows(spark, merged.observe(flags, *merge.upsert_counts(merged)).drop(merge.MATCHED, merge.INSERTED), w)
        result.target_rows_updated = int(flags.get.get("target_rows_updated") or 0)
        result.keys_inserted = int(flags.get.get("keys_inserted") or 0)
        result.keys_updated = result.keys_kept - result.keys_inserted
        result.rows_written = result.target_rows_updated + result.keys_inserted
        return
    if exists and (mode == "append" or w.truncate):
        df = merge.align_columns(df, target.schema, fill_missing=True)
    df, obs = _counted(df, "written")
    if not exists:
        catalog.create(spark, df, w)
    elif mode == "append":
        df.write.insertInto(w.db_table)
    elif w.truncate:
        catalog.replace_rows(spark, df, w)
    else:
        catalog.recreate(spark, df, w)
    result.rows_written = int(obs.get.get("rows") or 0)
    if mode == "update":
        result.keys_inserted, result.keys_updated, result.target_rows_updated = result.keys_kept, 0, 0
    else:
        result.rows_in = result.rows_written


def _write_files(spark, df, w, result, stamp, stamp_column, extra_commit) -> None:
    table = FileTable(w.path, w.format)
    before = table.current(spark)
    mode = w.save_mode
    if before is None:
        if mode == "update":
            latest, counted, kept_obs = _upsert_input(df, w, None, result)
            shared_dir(spark)
            latest, obs = _counted(latest.checkpoint(eager=True), "written")
            _finish_counts(result, counted, kept_obs)
            table.replace(spark, latest, operation="create", extra=extra_commit, base=None)
            result.keys_inserted, result.keys_updated, result.target_rows_updated = result.keys_kept, 0, 0
        else:
            df, obs = _counted(df, "written")
            table.replace(spark, df, operation="create", extra=extra_commit)
            result.rows_in = int(obs.get.get("rows") or 0)
        result.rows_written = int(obs.get.get("rows") or 0)
        return
    target_schema = T.StructType.fromJson(json.loads(before["schema"]))
    if mode == "errorifexists":
        raise TargetExists(f"target {w.path} already exists")
    if mode == "ignore":
        return
    if mode == "append":
        df, obs = _counted(merge.align_columns(df, target_schema, fill_missing=True), "written")
        table.append(spark, df, extra=extra_commit)
        result.rows_in = result.rows_written = int(obs.get.get("rows") or 0)
    elif mode == "overwrite":
        if w.truncate:
            df = merge.align_columns(df, target_schema, fill_missing=True)
        df, obs = _counted(df, "written")
        table.replace(spark, df, schema=target_schema if w.truncate else None,
                      operation="truncate" if w.truncate else "overwrite", extra=extra_commit)
        result.rows_in = result.rows_written = int(obs.get.get("rows") or 0)
    elif mode == "update":
        latest, counted, kept_obs = _upsert_input(df, w, target_schema, result)
        # The merge reads the kept rows more than once; materialise them once in
        # the shared folder, which also fixes the input counts.
        shared_dir(spark)
        latest = latest.checkpoint(eager=True)
        _finish_counts(result, counted, kept_obs)
        key = merge.resolve(target_schema.names, w.update_unique_key)
        touched = touched_files(table.read_version(spark, before), latest, key)
        part = table.read_files(spark, touched, target_schema)
        merged = merge.upsert_frame(part, latest, w.update_unique_key,
                                    stamp_column=stamp_column, stamp=stamp, with_flags=True)
        flags = Observation("upsert_flags")
        merged = merged.observe(flags, *merge.upsert_counts(merged), F.count(F.lit(1)).alias("rows"))
        table.rewrite(spark, merged.drop(merge.MATCHED, merge.INSERTED), touched, base=before, extra=extra_commit)
        got = flags.get
        result.target_rows_updated = int(got.get("target_rows_updated") or 0)
        result.keys_inserted = int(got.get("keys_inserted") or 0)
        result.keys_updated = result.keys_kept - result.keys_inserted
        result.rows_written = result.target_rows_updated + result.keys_inserted
        result.extra["files_rewritten"] = len(touched)
    else:
        raise ValueError(f"unsupported save mode {mode!r}")


def _write_jdbc(spark, df, w, result) -> None:
    mode = w.save_mode
    opts = jdbc.write_options(w)
    exists = jdbc.table_exists(spark, w)
    if mode == "update" and exists:
        target_schema = jdbc.read_table(spark, w).schema
        latest, counted, kept_obs = _upsert_input(df, w, target_schema, result)
        # Staged once in the shared folder: the staging write reads it and the input counts settle.
        shared_dir(spark)
        latest = latest.checkpoint(eager=True)
        _finish_counts(result, counted, kept_obs)
        counts = jdbc.staged_upsert(spark, latest, w, merge.resolve(target_schema.names, w.update_unique_key))
        result.keys_inserted = counts["keys_inserted"]
        result.keys_updated = result.keys_kept - result.keys_inserted
        result.target_rows_updated = counts["target_rows_updated"]
        result.rows_written = result.target_rows_updated + result.keys_inserted
        return
    if mode == "errorifexists" and exists:
        raise TargetExists(f"target {w.db_table} already exists")
    if mode == "ignore" and exists:
        return
    if mode == "update":
        latest, counted, kept_obs = _upsert_input(df, w, None, result)
        shared_dir(spark)
        df, spark_mode = latest.checkpoint(eager=True), "append"
        _finish_counts(result, counted, kept_obs)
    else:
        if exists and mode == "append":
            target_schema = jdbc.read_table(spark, w).schema
            df = merge.align_columns(df, target_schema)
        spark_mode = {"append": "append", "overwrite": "overwrite", "errorifexists": "errorifexists",
                      "ignore": "ignore"}[mode]
    df, obs = _counted(df, "written")
    if mode == "append" and w.exactly_once:
        if not exists:
            spark.createDataFrame([], df.schema).write.format("jdbc").options(**opts).save()
        jdbc.append_once(spark, df, w)
    else:
        df.write.format("jdbc").options(**opts).mode(spark_mode).save()
    result.rows_written = int(obs.get.get("rows") or 0)
    if mode == "update":
        result.keys_inserted, result.keys_updated, result.target_rows_updated = result.keys_kept, 0, 0
    else:
        result.rows_in = result.rows_written


def read_target(spark: SparkSession, w: WriterSpec, partition_column: str | None = None,
                num_partitions: int = 8) -> DataFrame:
    """The target as it is now, for reading back what a job wrote.

    A database table is read through one connection unless ``partition_column`` names a
    numeric, date or timestamp column to read it by, in ``num_partitions`` ranges.
    """
    if catalog.is_catalog_table(w):
        return spark.table(w.db_table)
    if w.path:
        return FileTable(w.path, w.format).read(spark)
    return jdbc.read_table(spark, w, partition_column, num_partitions)
