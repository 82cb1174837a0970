"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class PassthroughColumns:
    """Passes input columns through an operator under temporary aliases to avoid name collisions."""

    def __init__(self, df: DataFrame, exclude: tuple[str, ...] = ()):
        self._names = [name for name in df.columns if name.lower() not in exclude]

    def hidden(self) -> list[Column]:
        """Return expressions that select the input columns under their temporary aliases."""
        return [
            F.col(_quote_identifier(name)).alias(f"_carried{i}")
            for i, name in enumerate(self._names)
        ]

    def restore(self, df: DataFrame, **results: Column) -> DataFrame:
        """Restore the original column names and append `results`, dropping input columns with the same names."""
        original_names = {
            f"_carried{i}": name
            for i, name in enumerate(self._names)
            if name.lower() not in results
        }
        # Rename last: within a single projection, a result expression could resolve against a restored column name.
        computed = df.select(
            *original_names,
            *(value.alias(f"_{name}") for name, value in results.items()),
        )
        return computed.toDF(*original_names.values(), *results)

    def update(self, df: DataFrame, **values: Column) -> DataFrame:
        """Return only the input columns, replacing those named in `values`."""
        columns = (
            values.get(name.lower(), F.col(f"_carried{i}"))
            for i, name in enumerate(self._names)
        )
        return df.select(*columns).toDF(*self._names)


def coalesce_to_empty(name: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
