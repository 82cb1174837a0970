"""A merge-on-read table updated by appending loads, each stored as a plain Parquet folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneframe.operators.distribution import Columns, lookup_join, names
from tuneframe.sources import storage
from tuneframe.sources.tables import create_local_table

LOADS_PER_COMPACTION = 16
_MAX_PUSHDOWN_KEYS = 1000


class StoredTable:
    """A table of immutable partitions `load=1`, `load=2` and so on, each committed by Spark's `_SUCCESS` marker.

    Loads are therefore atomic for readers, and each writes only its own rows. `resolve` merges rows from any set of
    loads, numbered by the `load` column, into the current rows; by default it keeps the latest row per `key`.

    To keep reads fast, every 16th load compacts the previous 15, every 256th the previous 255, and so on. Replaced
    folders are retained for in-flight readers; `superseded` lists them. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Columns,
        resolve: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self._no_rows = create_local_table(spark, [], f"{schema}, load BIGINT")
        self._columns = self._no_rows.columns[:-1]
        self._key = names(key)
        self._resolve = resolve or self._last_of_each_key

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        loads = _covering_loads(self._last_load())
        return (
            self._resolve(self._rows_of(loads))
            if len(loads) > 1
            else self._rows_of(loads)
        ).select(self._columns)

    def read_for(self, keys: DataFrame) -> DataFrame:
        """Return the current rows matching `keys`, whose columns must be a prefix of the table's key columns.

        Loads are sorted by key, so pushing down a few values of the first key column skips most row groups.
        """
        df, leading_key = self.history(), self._key[0]
        if df is not self._no_rows:
            key_values = [
                value
                for (value,) in keys.select(leading_key)
                .distinct()
                .take(_MAX_PUSHDOWN_KEYS + 1)
            ]
            if len(key_values) <= _MAX_PUSHDOWN_KEYS:
                df = df.filter(F.col(leading_key).isin(key_values))
            df = self._resolve(
                lookup_join(df, keys.distinct(), keys.columns, salt_by=self._key)
            )
        return df.select(self._columns)

    def history(self) -> DataFrame:
        """Return the current rows and older versions not yet removed by compaction, each with its `load`."""
        return self._rows_of(_covering_loads(self._last_load()))

    def append(self, df: DataFrame) -> None:
        """Append a load, which must have at most one row per key. A failed write leaves the table unchanged."""
        next_load = self._last_load() + 1
        loads_to_compact = [
            load
            for load in _covering_loads(next_load - 1)
            if load not in _covering_loads(next_load)
        ]
        df = df.select(self._columns)
        if loads_to_compact:
            df = self._resolve(
                self._rows_of(loads_to_compact).union(
                    df.withColumn("load", F.lit(next_load))
                )
            )
        typed = df.select(
            *(
                F.col(name).cast(self._no_rows.schema[name].dataType)
                for name in self._columns
            )
        )
        storage.save_table(
            typed.sortWithinPartitions(*self._key), self._folder(next_load)
        )

    def superseded(self) -> list[str]:
        """Return the load folders replaced by compaction, which new reads no longer use."""
        last_load = self._last_load()
        return [
            self._folder(load)
            for load in sorted(
                set(range(1, last_load)) - set(_covering_loads(last_load))
            )
        ]

    def _last_load(self) -> int:
        def is_committed(load: int) -> bool:
            return storage.exists(
                self.spark, storage.child_path(self._folder(load), "_SUCCESS")
            )

        load_ids = (
            name.removeprefix("load=")
            for name in storage.list_names(self.spark, self.path)
        )
        return next(
            filter(
                is_committed,
                sorted(map(int, filter(str.isdigit, load_ids)), reverse=True),
            ),
            0,
        )

    def _rows_of(self, loads: list[int]) -> DataFrame:
        if not loads:
            return self._no_rows
        reader = self.spark.read.schema(self._no_rows.schema).option(
            "basePath", self.path
        )
        return reader.parquet(
            *(storage.escape_glob(self._folder(load)) for load in loads)
        )

    def _folder(self, load: int) -> str:
        return storage.child_path(self.path, f"load={load}")

    def _last_of_each_key(self, df: DataFrame) -> DataFrame:
        latest_values = (
            F.max_by(name, "load").alias(name)
            for name in self._columns
            if name not in self._key
        )
        return df.groupBy(*self._key).agg(*latest_values)


def _covering_loads(load: int) -> list[int]:
    """Return the loads needed to reconstruct the table as of `load`, newest first."""
    loads, span = [], 1
    while load:
        while load % (span * LOADS_PER_COMPACTION) == 0:
            span *= LOADS_PER_COMPACTION
        loads.append(load)
        load -= span
    return loads
