"""A Parquet table that supports overwrites and upserts without modifying existing files."""

import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from itertools import chain, takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.layouts import Layout
from footfall.runtime.files import Files, escape_glob

DELETED = "_deleted"
WRITES_BETWEEN_COMPACTIONS = 32

_PRECEDENCE, _PART = "_precedence", "_part"
_REPLACE = "replace"
_REWRITE = "rewrite"
_UPSERT = "upsert"
_INSERT = "insert"


class _Write(NamedTuple):
    number: int
    kind: str
    batch: str
    path: str
    folders: dict[int, str]


class ParquetTable:
    """A single-writer, merge-on-read table stored as one numbered subfolder per write.

    A write is committed once Spark adds ``_SUCCESS`` to its subfolder, so readers never see partial
    writes and an interrupted write is safe to retry. A write whose ``batch_id`` is already
    committed is skipped, which turns at-least-once delivery into exactly-once.

    Inserts and upserts write only the incoming rows, partitioned by the layout's ``part``. A read
    takes each key's latest upsert, falling back to its first insert, and shuffles only partitions
    that span multiple writes. Unless ``keep_history`` is set, those partitions are compacted
    periodically, and unused folders created by this instance are deleted.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: Layout, keep_history: bool = False
    ):
        self.layout = layout
        self._spark = spark
        self._path = path
        self._keep_history = keep_history
        self._files = Files(spark)
        self._writers_view: list[_Write] | None = None

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self._files.make_folder(self._path)

    def refusal(self) -> Column:
        """Return a column with each row's rejection reason, or null if the row is valid."""
        return self.layout.refusal()

    def batches(self) -> list[str]:
        """Return the committed batch IDs in write order."""
        return [write.batch for write in self._writes() if write.batch]

    def parts_of(self, keys_df: DataFrame) -> set[int]:
        """Return the partitions that the given keys map to."""
        return {
            row[0]
            for row in keys_df.selectExpr(self.layout.part or "0").distinct().collect()
        }

    def read(
        self,
        *,
        before: str | None = None,
        parts: Collection[int] | None = None,
        narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding the batch ID ``before``.

        ``parts`` limits the read to the given partitions. ``narrow`` filters rows before the
        deduplication shuffle. If it keeps a row, it must also keep all later rows for that key.
        """
        live_folders = [
            paths
            for part, paths in self._live(before).items()
            if parts is None or part in parts
        ]
        df = narrow(
            self._scan(paths[0] for paths in live_folders if len(paths) == 1)
        ).drop(_PRECEDENCE)
        if folders_to_merge := [
            folder for paths in live_folders if len(paths) > 1 for folder in paths
        ]:
            value_cols = (*self.layout.values, DELETED)
            agg_exprs = (F.max_by(name, _PRECEDENCE).alias(name) for name in value_cols)
            merged_df = (
                narrow(self._scan(folders_to_merge))
                .groupBy(*self.layout.key)
                .agg(*agg_exprs)
            )
            df = df.unionByName(merged_df)
        return df.where(~F.col(DELETED)).select(*self.layout.columns)

    def upserted(self, batch_id: str | None = None) -> DataFrame:
        """Read one upsert, or all of them if the table keeps its history, including tombstones."""
        upserts = (
            w
            for w in self._writes()
            if w.kind == _UPSERT and batch_id in (None, w.batch)
        )
        folders = chain.from_iterable(write.folders.values() for write in upserts)
        return self._scan(folders).select(*self.layout.columns)

    def replace(self, df: DataFrame, batch_id: str = "") -> None:
        """Overwrite the table with ``df``."""
        self._write(df, _REPLACE, batch_id)

    def upsert(self, df: DataFrame, batch_id: str = "") -> None:
        """Upsert rows, which must be unique by key. A true ``DELETED`` column deletes the key."""
        self._write(df, _UPSERT, batch_id)

    def insert(self, df: DataFrame, batch_id: str = "") -> None:
        """Insert rows whose keys have not been written before. Rows must be unique by key."""
        self._write(df, _INSERT, batch_id)

    def delete(self, keys_df: DataFrame) -> None:
        """Delete the given keys by rewriting the affected partitions."""
        if parts := self.parts_of(keys_df):
            remaining_df = self.read(parts=parts).join(
                keys_df, list(self.layout.key), "left_anti"
            )
            self._write(remaining_df, _REWRITE, parts=parts)

    def load(self, df: DataFrame) -> None:
        """Perform the initial load, unless it is already committed."""
        self.insert(df, "starting-rows")

    def compact(self) -> None:
        """Rewrite partitions that span multiple writes, so reads no longer need to merge them."""
        if parts := [
            part for part, folders in self._live().items() if len(folders) > 1
        ]:
            self._write(self.read(parts=parts), _REWRITE, parts=parts)

    def discard_history(self, before: str | None = None) -> list[str]:
        """Delete this instance's folders that ``read(before=before)`` and later reads don't use.

        Folders created by earlier runs are never deleted. Returns those that are unused.
        """
        earlier_writes = self._writes_before(before)
        live_paths = set(chain(*self._live(before).values()))
        # Keep these even if empty: the last overwrite supersedes all earlier writes, and the
        # initial load must not run twice.
        protected_writes = [
            write for write in earlier_writes if write.kind == _REPLACE
        ][-1:]
        protected_writes += [
            write for write in earlier_writes if write.batch == "starting-rows"
        ]
        retained_writes, unused_paths = [], []
        for write in earlier_writes:
            folders = {
                part: path for part, path in write.folders.items() if path in live_paths
            }
            if folders or write in protected_writes:
                retained_writes.append(write._replace(folders=folders))
                unused_paths += sorted(
                    set(write.folders.values()) - live_paths - {write.path}
                )
            else:
                unused_paths.append(write.path)
        self._writers_view = retained_writes + self._writes()[len(earlier_writes) :]
        return [
            folder for folder in unused_paths if not self._files.discard_if_own(folder)
        ]

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        columns = {**self.layout.columns, DELETED: "boolean", _PRECEDENCE: "bigint"}
        if paths := [escape_glob(folder) for folder in folders]:
            return self._spark.read.schema(
                Layout(self.layout.name, columns).schema
            ).parquet(*paths)
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns.items()
        )
        return self._spark.range(0).selectExpr(*null_exprs).limit(0)

    def _write(
        self, df: DataFrame, kind: str, batch_id: str = "", parts: Iterable[int] = ()
    ) -> None:
        """Commit a write. A rewrite lists its ``parts``, which each get a folder even if empty."""
        if kind != _REPLACE and not self.layout.key:
            raise ValueError(f"cannot {kind} into {self.layout.name}, which has no key")
        if not re.fullmatch(r"[A-Za-z0-9-]*", batch_id):
            raise ValueError(
                f"a batch label holds only letters, digits and hyphens: {batch_id!r}"
            )
        self._writers_view = self._writes()
        if batch_id in self.batches():
            return
        version = self._writers_view[-1].number + 1 if self._writers_view else 1
        is_compaction_due = version % (WRITES_BETWEEN_COMPACTIONS + 1) == 0
        if is_compaction_due and kind in (_UPSERT, _INSERT) and not self._keep_history:
            # Readers have had time to finish with the files replaced by the previous compaction.
            self.discard_history()
            self.compact()
            version += 1

        path = self._files.new_folder(f"{self._path}/{version:010d}_{kind}_{batch_id}_")
        output_df = df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.layout.columns.items()
            ),
            DELETED if DELETED in df.columns else f"false AS {DELETED}",
            f"{-version if kind == _INSERT else version}L AS {_PRECEDENCE}",
        )
        writer = output_df.write
        if self.layout.part:
            for part in parts:
                self._files.make_folder(f"{path}/{_PART}={part}")
            writer = output_df.withColumn(
                _PART, F.expr(self.layout.part)
            ).write.partitionBy(_PART)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.mode("append").parquet(path)
        self._writers_view.append(
            _Write(version, kind, batch_id, path, self._folders(path))
        )

    def _writes(self) -> list[_Write]:
        """List committed writes in order. The writer caches the list; readers always reload it."""
        if self._writers_view is not None:
            return self._writers_view
        writes = []
        for marker in self._files.glob(
            f"{escape_glob(self._path)}/[0-9]*_*_*_*/_SUCCESS"
        ):
            path = marker.rpartition("/")[0]
            version, kind, batch_id, _ = path.rpartition("/")[2].split("_")
            writes.append(
                _Write(int(version), kind, batch_id, path, self._folders(path))
            )
        return writes

    def _writes_before(self, batch_id: str | None) -> list[_Write]:
        return list(takewhile(lambda write: write.batch != batch_id, self._writes()))

    def _folders(self, path: str) -> dict[int, str]:
        """Map each partition of a write to its folder. An unpartitioned table uses partition 0."""
        if not self.layout.part:
            return {0: path}
        folders = self._files.glob(f"{escape_glob(path)}/{_PART}=*")
        parts = (int(folder.rpartition("=")[2]) for folder in folders)
        return {part: f"{path}/{_PART}={part}" for part in parts}

    def _live(self, before: str | None = None) -> dict[int, list[str]]:
        """Map each partition to the folders that hold its data in the snapshot."""
        live_folders = defaultdict(list)
        for write in self._writes_before(before):
            if write.kind == _REPLACE:
                live_folders.clear()
            for part, folder in write.folders.items():
                if write.kind == _REWRITE:
                    live_folders[part].clear()
                live_folders[part].append(folder)
        return live_folders
