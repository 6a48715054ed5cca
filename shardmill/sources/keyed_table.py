"""Upserts on plain Parquet."""

import re
from collections.abc import Iterator, Sequence
from itertools import accumulate, islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shardmill.storage import (
    FolderTracker,
    child_names,
    create_empty_file,
    stored_bytes,
)

_FOLDER = re.compile(r"(?P<sequence>\d{12})-[0-9a-f]{32}")
_MARKER = re.compile(r"_upsert-(?P<number>-?\d+)(?:-above-(?P<below>.+))?")


class _Layer(NamedTuple):
    number: int
    folder: str
    below: str | None


class KeyedTable:
    """A single-writer Parquet table where an upsert replaces all rows matching its non-null keys.

    Each upsert writes a new layer and commits it with a marker file, so an interrupted write leaves the previous
    version readable. A layer is compacted only once the combined size of newer layers reaches its own. Small
    upserts therefore never rewrite a large table, and the number of layers stays logarithmic.

    The latest `retained` versions are readable. A writer deletes its own layers once no retained version references
    them. Unreferenced layers from earlier runs are left in place and listed by `superseded`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType,
        retained: int = 2,
    ):
        self.spark = spark
        self.path = path
        self.keys = keys
        self.schema = schema
        self.retained = max(retained, 1)
        self._own = FolderTracker(spark)

    def version(self) -> int | None:
        """Return the latest committed version number, or None if nothing has been committed."""
        return next((layers[0].number for layers in self._versions()), None)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current table, or its state as of version `as_of`."""
        versions = [
            layers
            for layers in self._versions()
            if as_of is None or layers[0].number <= as_of
        ]
        if versions:
            return self._newest_rows([self._rows_of(layer) for layer in versions[0]])
        if as_of is not None:
            raise LookupError(f"{self.path} retains no version as old as {as_of}.")
        return self.spark.createDataFrame([], self.schema).limit(0)

    def upsert(self, df: DataFrame, number: int | None = None) -> bool:
        """Insert or replace rows. Return False without writing if the table is already at version `number` or later."""
        layers = next(self._versions(), [])
        if number is None:
            number = layers[0].number + 1 if layers else 0
        elif layers and number <= layers[0].number:
            return False
        sizes = [
            stored_bytes(self.spark, f"{self.path}/{layer.folder}") for layer in layers
        ]
        merge_count = max(
            (
                i + 1
                for i, total in enumerate(accumulate(sizes))
                if 2 * sizes[i] <= total
            ),
            default=0,
        )
        sequence = (
            int(_FOLDER.fullmatch(layers[0].folder)["sequence"]) + 1 if layers else 0
        )
        folder = self._own.new(self.path, f"{sequence:012d}")
        self._newest_rows(
            [df.select(*self.schema.names), *map(self._rows_of, layers[:merge_count])]
        ).write.parquet(folder)
        parent_suffix = (
            f"-above-{layers[merge_count].folder}" if layers[merge_count:] else ""
        )
        create_empty_file(self.spark, f"{folder}/_upsert-{number}{parent_suffix}")
        self._own.remove_among(self.superseded())
        return True

    def superseded(self) -> list[str]:
        """List the directories that no retained version references. They can be deleted while no writer is running."""
        referenced = {layer.folder for layers in self._versions() for layer in layers}
        return [
            f"{self.path}/{folder}"
            for folder in self._folders()
            if folder not in referenced
        ]

    def _folders(self) -> list[str]:
        return list(filter(_FOLDER.fullmatch, child_names(self.spark, self.path)))

    def _layer(self, folder: str) -> _Layer | None:
        markers = filter(
            None,
            map(
                _MARKER.fullmatch,
                child_names(self.spark, f"{self.path}/{folder}", "_upsert-*"),
            ),
        )
        return next(
            (
                _Layer(int(marker["number"]), folder, marker["below"])
                for marker in markers
            ),
            None,
        )

    def _versions(self) -> Iterator[list[_Layer]]:
        """Yield each retained version as a list of layers. Both versions and layers are ordered newest first."""
        for head in islice(
            filter(None, map(self._layer, reversed(self._folders()))), self.retained
        ):
            layers = [head]
            while layers[-1].below:
                layers.append(self._layer(layers[-1].below))
            yield layers

    def _rows_of(self, layer: _Layer) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            f"{self.path}/{layer.folder}"
        )

    def _newest_rows(self, layers: Sequence[DataFrame]) -> DataFrame:
        """Merge layers, keeping each key's newest rows. A large layer is not shuffled if newer layers are small."""
        merged_df = layers[0]
        newer_keys = layers[0].select(*self.keys)
        for layer in layers[1:]:
            merged_df = merged_df.unionByName(
                layer.join(newer_keys, list(self.keys), "left_anti")
            )
            newer_keys = newer_keys.union(layer.select(*self.keys))
        return merged_df
