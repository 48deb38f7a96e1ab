"""Versioned Parquet tables with atomic commits.

A plain overwrite deletes the old rows before the new ones are committed, and a failed append can
leave partial output behind. Here each write goes to a new directory (a part), and then one small journal
entry records which parts make up the table. A table supports only one writer at a time.
"""

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import element_at, split

from civiclake.sources import filesystem


class VersionedRecord:
    """A small JSON record that stores each version as a new, sequentially numbered file."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        names = filesystem.list_names(spark, folder)
        self._number = int(names[-1].removesuffix(".json")) if names else 0
        self.record: dict[str, Any] = (
            json.loads(filesystem.read_text(spark, f"{folder}/{names[-1]}"))
            if names
            else {}
        )

    def latest(self, n: int) -> list[dict[str, Any]]:
        """Return the last ``n`` versions of the record, oldest first."""
        versions = range(max(self._number - n, 0) + 1, self._number + 1)
        paths = (f"{self._folder}/{version:010d}.json" for version in versions)
        return [json.loads(filesystem.read_text(self._spark, path)) for path in paths]

    def update(self, **changes: Any) -> None:
        """Commit the changes as a new version. Fails if another writer has updated the record since it was read."""
        record = {**self.record, **changes}
        filesystem.write_text_atomically(
            self._spark,
            f"{self._folder}/{self._number + 1:010d}.json",
            json.dumps(record),
        )
        self._number += 1
        self.record = record


class VersionedTable:
    """A table snapshot taken on open, plus the commits made through this instance. Empty until first written."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._journal = VersionedRecord(spark, f"{path}/_journal")

    @property
    def parts(self) -> list[str]:
        """The names of the data directories that make up the table, oldest first."""
        return self.note("parts", [])

    def note(self, key: str, default: Any = None) -> Any:
        """Return a metadata value stored by an earlier commit."""
        return self._journal.record.get(key, default)

    def has_load(self, load_id: str) -> bool:
        """Return whether a load with this ID has already been appended."""
        return load_id in self.note("loads", [])

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        """Read the table, or only the given ``parts``. Later writes do not affect the result."""
        part_paths = (
            f"{self.path}/{part}" for part in (self.parts if parts is None else parts)
        )
        return self.spark.read.schema(self.schema).parquet(*part_paths)

    def parts_holding(self, keys_df: DataFrame) -> list[str]:
        """Return the parts that contain any key in ``keys_df``. Only the key columns are read."""
        part_col = element_at(split("_metadata.file_path", "/"), -2).alias("part")
        matched_df = (
            self.read()
            .select(*keys_df.columns, part_col)
            .join(keys_df, keys_df.columns, "left_semi")
        )
        return [row.part for row in matched_df.select("part").distinct().collect()]

    def append(
        self, df: DataFrame, load_id: str | None = None, **metadata: Any
    ) -> DataFrame:
        """Append ``df`` and return the stored rows. Repeating a ``load_id`` is a no-op that returns no rows.

        ``metadata`` is stored in the same commit; values given as aggregate expressions are evaluated over ``df``.
        """
        if load_id is not None:
            if self.has_load(load_id):
                return df.limit(0)
            metadata["loads"] = [*self.note("loads", []), load_id]
        return self._commit(df, self.parts, metadata)

    def replace(
        self, df: DataFrame, keep: Sequence[str] = (), **metadata: Any
    ) -> DataFrame:
        """Replace all parts except those in ``keep`` with ``df``, which may derive from this table.

        Returns the stored rows. Columns outside the schema are stored and returned as a record of
        the change; ``read`` omits them.
        """
        return self._commit(df, keep, metadata)

    def unused_folders(self, retained_versions: int = 0) -> list[str]:
        """List directories safe to expire: those not used by the current or the previous ``retained_versions``."""
        live_parts = {
            part
            for version in self._journal.latest(retained_versions + 1)
            for part in version["parts"]
        }
        names = filesystem.list_names(self.spark, self.path)
        return [
            f"{self.path}/{name}"
            for name in names
            if name.startswith("rows-") and name not in live_parts
        ]

    def expire(self, retained_versions: int = 0) -> list[str]:
        """Delete the ``unused_folders`` written by this run, and return those from earlier runs, which are kept."""
        unused_dirs = set(self.unused_folders(retained_versions))
        filesystem.remove_owned_dirs(self.spark, lambda path: path in unused_dirs)
        return self.unused_folders(retained_versions)

    def _commit(
        self, df: DataFrame, retained_parts: Sequence[str], metadata: dict[str, Any]
    ) -> DataFrame:
        part = filesystem.new_dir_path(self.path, "rows").rpartition("/")[2]
        metrics = [
            value.alias(name)
            for name, value in metadata.items()
            if isinstance(value, Column)
        ]
        observation = Observation()
        (df.observe(observation, *metrics) if metrics else df).write.parquet(
            f"{self.path}/{part}"
        )
        self._journal.update(
            **{**metadata, **(observation.get if metrics else {})},
            parts=[*retained_parts, part],
        )
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{part}")
