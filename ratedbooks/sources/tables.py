"""Persistent tables with atomic commits.

Overwriting a folder in place loses the existing data if the job fails. Instead, each change is
written to a new folder and only becomes visible once a small commit file references it::

    <table>/rows/layer=7/part-*.parquet
    <table>/commits/7.json

Files are never deleted; :meth:`StoredTable.obsolete_folders` lists the folders that a retention
policy may clean up. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ratedbooks.operators.joins import join_null_safe
from ratedbooks.sources import files
from ratedbooks.sources.formats import FORMATS
from ratedbooks.sources.schemas import SchemaError

ROWS_DATASET = "rows"

# Fully compact the table after this many upserts to keep reads cheap.
UPSERTS_PER_COMPACTION = 16

# Tiered compaction: merge appended folders once this many share a generation. The folder count and
# write amplification then grow only logarithmically with the number of appends.
FOLDERS_PER_MERGE = 8

_REPLACED_KEYS = "replaced_keys"

CommitMetadata = Mapping[str, Any]


class StoredTable:
    """A versioned table at ``path``, with optional side tables updated in the same commit.

    Each commit can include ``notes``, arbitrary JSON metadata that lets a restarted job identify
    completed work. ``partition_by`` maps :data:`ROWS_DATASET` or a side table to its partition
    column, if any. Only writers need to set ``partition_by`` and ``file_format``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Mapping[str, str] | None = None,
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        self._partition_by = partition_by or {}
        self._format = FORMATS[file_format]
        self._version = max(self._numbers("commits", r"(\d+)\.json"), default=0)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version() > 0

    def version(self) -> int:
        """Return the latest committed version, or 0 if there are no commits."""
        # Versions are consecutive, so a long-running job can probe for the next without relisting.
        while files.exists(self.spark, self._commit_file(self._version + 1)):
            self._version += 1
        return self._version

    def notes(self) -> CommitMetadata:
        """Return the metadata attached to the latest commit."""
        return self._last_commit()["notes"]

    def read(self, part: str = ROWS_DATASET) -> DataFrame:
        """Read the current snapshot of the table or one of its side tables."""
        parts = self._last_commit()["parts"]
        if part not in parts:
            raise FileNotFoundError(f"{self.path} has no committed {part}")
        df = self._scan(part, parts[part])
        if part == ROWS_DATASET and _REPLACED_KEYS in parts:
            tombstones_df = self._scan(_REPLACED_KEYS, parts[_REPLACED_KEYS])
            keys = tombstones_df.drop("layer").columns
            tombstones_df = tombstones_df.withColumnRenamed("layer", "replaced_in")
            is_older = col("layer") < col("replaced_in")
            df = join_null_safe(df, tombstones_df, keys, "left_anti", is_older)
        return df.drop("layer")

    def location(self, part: str = ROWS_DATASET) -> str:
        """Return the folder last written by :meth:`replace`, which any tool can read directly."""
        layers = self._last_commit()["parts"][part]["layers"]
        if len(layers) > 1:
            raise ValueError(f"{self.path} has changed since it was last replaced")
        return self._folder(part, layers[0])

    def serve_as(self, name: str) -> None:
        """Expose the table as a catalog view that is refreshed after every commit.

        With a metastore, any SQL client can query the view. If the job stops right after a commit,
        the view stays stale until the next commit or the next call to this method.
        """
        commit = self._last_commit()
        if commit.get("view") == name:
            self.create_view(name)
        else:
            self._write_commit({**commit, "view": name})

    def create_view(
        self, name: str, columns: Sequence[str] = (), part: str = ROWS_DATASET
    ) -> None:
        """Create or replace a catalog view pinned to the current snapshot.

        The table must be unpartitioned Parquet, since the view infers its types from the files.
        """
        parts = self._last_commit()["parts"]
        quoted_cols = map(
            _quote_identifier,
            columns or StructType.fromJson(parts[part]["schema"]).names,
        )
        query = f"SELECT {', '.join(quoted_cols)} FROM {self._sql(part, parts[part])} stored"
        if part == ROWS_DATASET and _REPLACED_KEYS in parts:
            keys = map(
                _quote_identifier,
                StructType.fromJson(parts[_REPLACED_KEYS]["schema"]).names,
            )
            query += (
                f" LEFT ANTI JOIN {self._sql(_REPLACED_KEYS, parts[_REPLACED_KEYS])} replaced"
                " ON stored.layer < replaced.layer"
            ) + "".join(f" AND stored.{key} <=> replaced.{key}" for key in keys)
        view = ".".join(map(_quote_identifier, name.split(".")))
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")

    def obsolete_folders(self) -> list[str]:
        """List superseded and uncommitted folders. Only valid when no write is in progress."""
        parts = self._last_commit()["parts"]
        return sorted(
            self._folder(part, layer)
            for part in files.list_names(self.spark, self.path)
            for layer in self._layers(part)
            if layer not in parts.get(part, {}).get("layers", ())
        )

    def replace(
        self,
        df: DataFrame,
        notes: CommitMetadata | None = None,
        **side_tables: DataFrame,
    ) -> None:
        """Atomically overwrite the table and its side tables."""
        self._commit({**side_tables, ROWS_DATASET: df}, {}, notes)

    def append(
        self,
        df: DataFrame,
        notes: CommitMetadata | None = None,
        **side_tables: DataFrame,
    ) -> None:
        """Append rows to the table and its side tables, creating them if needed."""
        self._commit(
            {**side_tables, ROWS_DATASET: df}, self._last_commit()["parts"], notes
        )
        self._merge_recent()

    def upsert(
        self, df: DataFrame, keys: DataFrame, notes: CommitMetadata | None = None
    ) -> None:
        """Delete existing rows that match ``keys`` using null-safe equality, and insert ``df``.

        This is merge-on-read: only the keys and new rows are written, and readers filter out the
        superseded rows.
        """
        if not self.exists():
            self.replace(df, notes)
            return
        self.append(df, notes, **{_REPLACED_KEYS: keys})
        if (
            len(self._last_commit()["parts"][_REPLACED_KEYS]["layers"])
            >= UPSERTS_PER_COMPACTION
        ):
            self.compact()

    def compact(self) -> None:
        """Rewrite the table and its side tables into one folder each, without changing the data."""
        commit = self._last_commit()
        parts = {
            part: self.read(part) for part in commit["parts"] if part != _REPLACED_KEYS
        }
        self._commit(parts, {}, commit["notes"])

    def restore(self, version: int) -> None:
        """Roll back the table and its side tables to an earlier :meth:`version`."""
        commit = self._read_commit(version)
        self._commit({}, commit["parts"], commit["notes"])

    def _merge_recent(self) -> None:
        """Merge each dataset's newest folders until every generation is below the threshold."""
        commit = self._last_commit()
        if _REPLACED_KEYS in commit["parts"]:
            return
        merged_dfs = {}
        retained_parts = dict(commit["parts"])
        generations = {}
        for part, entry in commit["parts"].items():
            layer_gens = [
                entry.get("generations", {}).get(str(layer), 0)
                for layer in entry["layers"]
            ]
            gens_to_merge = [
                gen for gen in layer_gens if layer_gens.count(gen) >= FOLDERS_PER_MERGE
            ]
            if gens_to_merge:
                start = layer_gens.index(gens_to_merge[0])
                older_layers = entry["layers"][:start]
                recent_layers = entry["layers"][start:]
                df = self._scan(part, {**entry, "layers": recent_layers}).drop("layer")
                partition_cols = (
                    [self._partition_by[part]] if part in self._partition_by else []
                )
                merged_dfs[part] = df.hint("rebalance", *partition_cols)
                retained_parts[part], generations[part] = {
                    **entry,
                    "layers": older_layers,
                }, gens_to_merge[0] + 1
        if merged_dfs:
            self._commit(merged_dfs, retained_parts, commit["notes"], generations)
            self._merge_recent()

    def _commit(
        self,
        new_dfs: Mapping[str, DataFrame],
        retained_parts: dict,
        notes: CommitMetadata | None,
        generations: Mapping[str, int] | None = None,
    ) -> None:
        last_commit = self._last_commit()
        layer = last_commit.get("layer", self._version) + 1
        while any(
            files.exists(self.spark, self._folder(part, layer)) for part in new_dfs
        ):
            layer += 1
        parts = dict(retained_parts)
        for part, df in new_dfs.items():
            if part in retained_parts:
                self._check_fits(part, df, retained_parts[part])
            df.write.save(
                self._folder(part, layer),
                self._format.name,
                partitionBy=self._partition_by.get(part),
                **self._format.write_options,
            )
            layers = retained_parts.get(part, {}).get("layers", ())
            layer_gens = retained_parts.get(part, {}).get("generations", {})
            parts[part] = {
                "format": self._format.name,
                "schema": df.schema.jsonValue(),
                "layers": [*layers, layer],
                "generations": {
                    **{
                        older_layer: layer_gens.get(str(older_layer), 0)
                        for older_layer in layers
                    },
                    layer: (generations or {}).get(part, 0),
                },
            }
        self._write_commit(
            {**last_commit, "notes": notes or {}, "parts": parts, "layer": layer}
        )

    def _write_commit(self, commit: dict) -> None:
        files.create_text(
            self.spark, self._commit_file(self._version + 1), json.dumps(commit)
        )
        if commit.get("view"):
            self.create_view(commit["view"])

    def _check_fits(self, part: str, df: DataFrame, entry: dict) -> None:
        expected = entry["format"], StructType.fromJson(entry["schema"]).simpleString()
        actual = self._format.name, df.schema.simpleString()
        if actual != expected:
            raise SchemaError(
                f"{self.path}: cannot add {actual} to {part}, which holds {expected}"
            )

    def _last_commit(self) -> dict:
        version = self.version()
        return self._read_commit(version) if version else {"notes": {}, "parts": {}}

    def _read_commit(self, version: int) -> dict:
        return json.loads(files.read_text(self.spark, self._commit_file(version)))

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/commits/{version}.json"

    def _sql(self, part: str, entry: dict) -> str:
        """Build a subquery that unions a dataset's folders and adds a ``layer`` column."""
        fields = StructType.fromJson(entry["schema"])
        columns = ", ".join(_quote_identifier(field.name) for field in fields)
        layer_queries = [
            f"SELECT {columns}, {layer} AS layer FROM parquet.{_quote_identifier(self._folder(part, layer))}"
            for layer in entry["layers"]
        ]
        return f"({' UNION ALL '.join(layer_queries)})"

    def _scan(self, part: str, entry: dict) -> DataFrame:
        schema = StructType.fromJson(entry["schema"]).add("layer", "integer")
        file_format = FORMATS[entry["format"]]
        return self.spark.read.load(
            [self._folder(part, layer) for layer in entry["layers"]],
            file_format.name,
            schema,
            basePath=f"{self.path}/{part}",
            **file_format.read_options,
        ).select(*schema.names)

    def _folder(self, part: str, layer: int) -> str:
        return f"{self.path}/{part}/layer={layer}"

    def _layers(self, part: str) -> list[int]:
        return self._numbers(part, r"layer=(\d+)")

    def _numbers(self, folder: str, pattern: str) -> list[int]:
        names = files.list_names(self.spark, f"{self.path}/{folder}")
        return [
            int(match[1]) for name in names if (match := re.fullmatch(pattern, name))
        ]


def read_stored(spark: SparkSession, name_or_path: str) -> DataFrame:
    """Read a catalog table or view, or a :class:`StoredTable` if given a path containing "/"."""
    if "/" in name_or_path:
        return StoredTable(spark, name_or_path).read()
    return spark.table(name_or_path)


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
