"""A keyed lake table whose streaming update cost scales with batch size rather than table size."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from farelake.sources import storage
from farelake.sources.formats import read_written_table
from farelake.sources.lake import Lake

# Compaction is skipped until the number of parts exceeds this threshold.
MAX_UNCOMPACTED_PARTS = 3

# A part retired by compaction stays readable until this many more have been retired.
RETIRED_PARTS = 100

_EMPTY_MANIFEST = {"batch_id": None, "parts": [], "retired": []}


@dataclass(frozen=True)
class IncrementalTable:
    """A merge-on-read table whose *parts* each hold one row per key and are merged by ``fold``.

    Each batch writes one new part. Older parts are compacted into it once the newer parts together
    reach their size, so the part count and write amplification grow only logarithmically.
    A versioned manifest then lists the current parts; the update is not visible until it exists.
    """

    lake: Lake
    name: str
    schema: str
    fold: Callable[[DataFrame], DataFrame]

    def add(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Merge rows into the table, skipping a replay of the last committed batch."""
        spark = rows.sparkSession
        version, manifest = self._latest(spark)
        if batch_id is not None and batch_id == manifest["batch_id"]:
            return
        parts, retired = manifest["parts"], list(manifest["retired"])
        new_folder = f"{self.name}/part-{len(parts) + len(retired)}"
        target_folder = retired.pop(0) if len(retired) > RETIRED_PARTS else new_folder
        sizes = [size for _, size in parts]
        candidate_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        compact_from = (
            next(candidate_indices, len(parts))
            if len(parts) > MAX_UNCOMPACTED_PARTS
            else len(parts)
        )
        folders_to_compact = [name for name, _ in parts[compact_from:]]

        self.lake.overwrite(
            target_folder,
            self.fold(self._read(spark, folders_to_compact).unionByName(rows)),
        )
        new_part = [
            target_folder,
            storage.get_folder_size_bytes(spark, self.lake.path(target_folder)),
        ]
        parts, retired = [*parts[:compact_from], new_part], retired + folders_to_compact
        new_manifest = {"batch_id": batch_id, "parts": parts, "retired": retired}
        storage.create_text_atomically(
            spark, self._version_path(version + 1), json.dumps(new_manifest)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current snapshot, with one row per key."""
        folders = [name for name, _ in self._latest(spark)[1]["parts"]]
        parts_df = self._read(spark, folders)
        return self.fold(parts_df) if len(folders) > 1 else parts_df

    def _read(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        paths = [self.lake.path(folder) for folder in folders]
        return read_written_table(spark, paths, self.lake.table_format, self.schema)

    def _version_path(self, number: int) -> str:
        return f"{self.lake.path(self.name)}/_versions/{number}.json"

    def _latest(self, spark: SparkSession) -> tuple[int, dict]:
        """Find the latest version and its manifest by exponential search, avoiding a listing."""
        version, step = 0, 1
        while step:
            found = storage.exists(spark, self._version_path(version + step))
            version, step = (
                (version + step, step * 2) if found else (version, step // 2)
            )
        if not version:
            return 0, _EMPTY_MANIFEST
        return version, json.loads(
            storage.read_text(spark, self._version_path(version))
        )
