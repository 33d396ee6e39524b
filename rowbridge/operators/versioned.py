"""Upserts in which an older change never replaces a newer one, whoever commits first."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowbridge.operators import merge
from rowbridge.session import shared_dir
from rowbridge.sinks.filetable import CommitConflict, FileTable

CHANGE_ORDER = ["changed_at", "change_id"]
# Per-key version columns kept in the target so older changes never win.
VERSION_TS = "_applied_changed_at"
VERSION_ID = "_applied_change_id"


def with_version_columns(df: DataFrame) -> DataFrame:
    """A mirror prepared for such upserts: empty version columns added."""
    return df.withColumn(VERSION_TS, F.lit(None).cast("timestamp")).withColumn(VERSION_ID, F.lit(None).cast("long"))


def upsert_newest(spark: SparkSession, changes: DataFrame, target: FileTable, key: str, *,
                  stamp_column: str | None = None, stamp: Column | None = None, extra: dict | None = None) -> None:
    """Upsert the latest change per key where it is newer than the version applied before.

    Changes without a key are rejected.  Only the data files holding the keys are
    rewritten.  Raises ``CommitConflict`` if another writer committed in between.
    """
    version = target.current(spark)
    current = target.read_version(spark, version)
    latest = merge.latest_per_key(merge.reject_null_keys(changes, key), key, CHANGE_ORDER)
    latest = latest.cache()
    # One pass over the target's key and version columns gives the files to
    # rewrite and the version already applied for each key of the batch.
    seen = (current.select(key, VERSION_TS, VERSION_ID, F.col("_metadata.file_path").alias("_rb_file"))
            .join(latest.select(key), on=key, how="left_semi")).cache()
    try:
        touched = sorted(FileTable.relative_file(r[0]) for r in seen.select("_rb_file").distinct().collect())
        versions = seen.groupBy(key).agg(F.max(F.struct(VERSION_TS, VERSION_ID)).alias("_rb_v"))
        newer = latest.join(versions, on=key, how="left").where(
            F.col("_rb_v").isNull() | F.col(f"_rb_v.{VERSION_TS}").isNull()
            | (F.struct(F.col("changed_at"), F.col("change_id")) > F.col("_rb_v"))).drop("_rb_v")
        names = {n.lower() for n in current.columns}
        supplied = newer.select(
            *[F.col(c) for c in newer.columns if c.lower() in names],
            F.col("changed_at").alias(VERSION_TS), F.col("change_id").alias(VERSION_ID))
        aligned = merge.align_columns(supplied, current.schema)
        part = target.read_files(spark, touched, current.schema)
        merged = merge.upsert_frame(part, aligned, key, stamp_column=stamp_column,
                                    stamp=F.current_timestamp() if stamp is None else stamp)
        target.rewrite(spark, merged, touched, base=version, extra=extra)
    finally:
        seen.unpersist()
        latest.unpersist()


def upsert_together(spark: SparkSession, runs: Sequence[DataFrame], target: FileTable, key: str, **options) -> int:
    """Start one upsert for each of ``runs`` at the same time and return how often one had to start again.

    A run that meets another's commit starts again from the new version.  Each conflict
    means that another run has finished, so all of them end.
    """
    shared_dir(spark)

    def upsert(changes: DataFrame) -> int:
        conflicts = 0
        while True:
            try:
                upsert_newest(spark, changes, target, key, **options)
                return conflicts
            except CommitConflict:
                conflicts += 1

    if not runs:
        return 0
    with ThreadPoolExecutor(len(runs)) as pool:
        return sum(pool.map(inheritable_thread_target(spark)(upsert), runs))
