"""Warehouse tables kept as folders of Parquet (or other) files with a commit log.

A table folder holds ``data/<id>/`` folders written by Spark and a ``_log/``
folder of numbered JSON entries.  Each entry lists the data folders that make up
that version of the table, its schema, and optional job metadata (a high-water
mark, the streaming batch that wrote it).  A version becomes visible only when
its entry is published, by an atomic rename, after Spark has committed all data
files.  So every write is all-or-nothing: a stopped run leaves an unlisted data
folder behind and the table as it was, and a rerun simply writes a new one.

Each entry lists its data files.  Append lists old and new files; overwrite
lists only the new ones; an upsert replaces just the files that hold a matched
key and keeps the rest.  Readers see the latest published entry.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rowbridge import session

LOG = "_log"
# Write on top of whatever version is newest; right only for rows that no version influenced.
NEWEST: dict = {}


class CommitConflict(RuntimeError):
    """Another writer published the same table version first."""


@dataclass
class FileTable:
    path: str
    format: str = "parquet"

    def _entry_names(self, spark: SparkSession) -> list[int]:
        names = session.list_names(spark, f"{self.path}/{LOG}")
        return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())

    def current(self, spark: SparkSession) -> dict | None:
        """The latest published log entry, or None when the table does not exist."""
        versions = self._entry_names(spark)
        if not versions:
            return None
        entry = json.loads(session.read_text(spark, f"{self.path}/{LOG}/{versions[-1]:012d}.json"))
        entry["version"] = versions[-1]
        return entry

    def history(self, spark: SparkSession) -> list[dict]:
        out = []
        for v in self._entry_names(spark):
            entry = json.loads(session.read_text(spark, f"{self.path}/{LOG}/{v:012d}.json"))
            entry["version"] = v
            out.append(entry)
        return out

    def exists(self, spark: SparkSession) -> bool:
        return self.current(spark) is not None

    def schema(self, spark: SparkSession) -> T.StructType | None:
        entry = self.current(spark)
        return None if entry is None else T.StructType.fromJson(json.loads(entry["schema"]))

    def read(self, spark: SparkSession) -> DataFrame:
        entry = self.current(spark)
        if entry is None:
            raise FileNotFoundError(f"table {self.path} does not exist")
        return self.read_version(spark, entry)

    def read_version(self, spark: SparkSession, entry: dict) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(entry["schema"]))
        return self.read_files(spark, self.files(spark, entry), schema)

    def read_files(self, spark: SparkSession, files: list[str], schema: T.StructType) -> DataFrame:
        """The rows of some of the table's data files (paths relative to ``data/``)."""
        if not files:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).format(self.format).load([f"{self.path}/data/{f}" for f in files])

    def _folder_files(self, spark: SparkSession, folder: str) -> list[str]:
        names = session.list_names(spark, f"{self.path}/data/{folder}")
        return sorted(f"{folder}/{n}" for n in names if not n.startswith(("_", ".")))

    def files(self, spark: SparkSession, entry: dict) -> list[str]:
        """Data files of a version, relative to ``data/``."""
        if "files" in entry:
            return list(entry["files"])
        return [f for folder in entry["folders"] for f in self._folder_files(spark, folder)]

    @staticmethod
    def relative_file(path: str) -> str:
        """A data file's path as listed in the log, from the path Spark reports for it."""
        return unquote(path[path.rindex("/data/") + len("/data/"):])

    def write_folder(self, df: DataFrame) -> str:
        """Write ``df`` to a new, unlisted data folder and return its id."""
        folder = f"{uuid.uuid4().hex}"
        df.write.format(self.format).mode("errorifexists").save(f"{self.path}/data/{folder}")
        return folder

    def commit(
        self,
        spark: SparkSession,
        folders: list[str],
        schema: T.StructType,
        *,
        files: list[str],
        expected_version: int | None,
        operation: str,
        extra: dict | None = None,
    ) -> int:
        """Publish a new version listing ``folders``; it must follow ``expected_version``."""
        version = 0 if expected_version is None else expected_version + 1
        entry = {"folders": folders, "files": files, "schema": schema.json(), "operation": operation}
        entry.update(extra or {})
        if not session.publish_text(spark, f"{self.path}/{LOG}/{version:012d}.json", json.dumps(entry)):
            raise CommitConflict(f"table {self.path} changed during the write (version {version})")
        return version

    @staticmethod
    def _carry(before: dict | None, extra: dict | None) -> dict:
        """Commit metadata: ``extra`` plus what later writers must not lose, the
        incremental high-water mark and the last committed batch of every stream."""
        out = dict(extra or {})
        if before is not None and "mark" in before and "mark" not in out:
            out["mark"] = before["mark"]
        streams = dict((before or {}).get("streams", {}))
        if "stream_query" in out:
            streams[out["stream_query"]] = out["stream_batch"]
        if streams:
            out["streams"] = streams
        return out

    def last_stream_batch(self, spark: SparkSession, query: str) -> int:
        """The last micro-batch of stream ``query`` committed to this table (-1 if none)."""
        entry = self.current(spark)
        return -1 if entry is None else int(entry.get("streams", {}).get(query, -1))

    def replace(self, spark: SparkSession, df: DataFrame, *, schema: T.StructType | None = None,
                operation: str = "overwrite", extra: dict | None = None, base: dict | None = NEWEST) -> int:
        """Make ``df`` the table's whole content, in one commit.

        If ``df`` depends on what the table held, ``base`` is the version it was read from
        (None: no table yet); a later version then raises ``CommitConflict``.
        """
        before = self.current(spark) if base is NEWEST else base
        extra = self._carry(before, extra)
        folder = self.write_folder(df)
        return self.commit(spark, [folder], schema or df.schema, files=self._folder_files(spark, folder),
                           expected_version=None if before is None else before["version"],
                           operation=operation, extra=extra)

    def rewrite(self, spark: SparkSession, df: DataFrame, replaced: list[str], *, base: dict, operation: str = "upsert",
                extra: dict | None = None) -> int:
        """Replace the data files ``replaced`` by ``df``'s rows, keeping every other file, in one commit.

        ``base`` is the version that ``df`` was read from; a later one raises ``CommitConflict``.
        """
        before = base
        extra = self._carry(before, extra)
        folder = self.write_folder(df)
        gone = set(replaced)
        kept = [f for f in self.files(spark, before) if f not in gone]
        folders = sorted({f.split("/", 1)[0] for f in kept} | {folder})
        return self.commit(spark, folders, T.StructType.fromJson(json.loads(before["schema"])),
                           files=kept + self._folder_files(spark, folder),
                           expected_version=before["version"], operation=operation, extra=extra)

    def append(self, spark: SparkSession, df: DataFrame, *, operation: str = "append",
               extra: dict | None = None, base: dict | None = NEWEST) -> int:
        """Add ``df``'s rows to the table (creating it when absent), in one commit; ``base`` as in ``replace``."""
        before = self.current(spark) if base is NEWEST else base
        extra = self._carry(before, extra)
        folder = self.write_folder(df)
        folders = ([] if before is None else list(before["folders"])) + [folder]
        files = ([] if before is None else self.files(spark, before)) + self._folder_files(spark, folder)
        schema = df.schema if before is None else T.StructType.fromJson(json.loads(before["schema"]))
        return self.commit(spark, folders, schema, files=files,
                           expected_version=None if before is None else before["version"],
                           operation=operation, extra=extra)

    def compact(self, spark: SparkSession, files: int) -> int:
        """Rewrite the table into about ``files`` data files, in one commit.

        Streamed appends and upserts leave one small folder per micro-batch; this
        rewrites the rows (same schema, same high-water mark and stream progress)
        so later scans open fewer files.
        """
        before = self.current(spark)
        if before is None:
            raise FileNotFoundError(f"table {self.path} does not exist")
        schema = T.StructType.fromJson(json.loads(before["schema"]))
        rows = self.read_version(spark, before).repartition(max(1, files))
        return self.replace(spark, rows, schema=schema, operation="compact", base=before)
