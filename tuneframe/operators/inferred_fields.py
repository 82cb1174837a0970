"""Infer a schema from JSONL lines and build a table with one typed column per top-level key."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tuneframe.functions import strict_json
from tuneframe.operators.channels import infer_common_type
from tuneframe.operators.distribution import with_expensive_column

# Wider tables are impractical. Inputs with more fields are rejected rather than truncated.
MAX_FIELDS = 10_000

# JSON types with a direct Spark equivalent. All other values are stored as strings.
_TYPES = {
    "string": "string",
    "integer": "bigint",
    "float": "double",
    "boolean": "boolean",
}


class InferredField(NamedTuple):
    """A JSON key, its inferred type and its column name (the key, sanitized and made unique if needed)."""

    name: str
    json_type: str
    column: str

    @property
    def stored_as(self) -> str:
        return self.json_type if self.json_type in _TYPES else "string"


def parse_json_fields(lines: DataFrame) -> DataFrame:
    """Add `members`: each field's `key`, `kind` and unquoted `value`, or null if the line is not a strict JSON object.

    Integers that overflow 64 bits are typed as 'float'.
    """

    def parse_member(member: Column) -> Column:
        value_type = F.replace(
            strict_json.value_type(member["value"]), F.lit("integer"), F.lit("float")
        )
        is_integer = (
            member["value"].rlike(r"\A-?[0-9]+\z")
            & member["value"].try_cast("long").isNotNull()
        )
        value_type = F.when(is_integer, "integer").otherwise(value_type)
        value = strict_json.unquote_value(member["value"])
        return F.struct(
            member["key"].alias("key"), value_type.alias("kind"), value.alias("value")
        )

    return with_expensive_column(
        lines, "members", F.transform(strict_json.members(F.col("line")), parse_member)
    )


def infer_fields(parsed: DataFrame) -> list[InferredField]:
    """Infer the fields from all rows of the `parse_json_fields` output, sorted by name."""
    value_types = F.collect_set(F.nullif("kind", F.lit("null")))
    field_rows = (
        parsed.select(F.inline("members"))
        .groupBy("key")
        .agg(infer_common_type(value_types))
        .take(MAX_FIELDS + 1)
    )
    if len(field_rows) > MAX_FIELDS:
        raise ValueError(
            f"the lines have more than {MAX_FIELDS} distinct keys; use their members as rows instead"
        )

    # Column names are case-insensitive in Spark and Parquet.
    fields, used_names = [], {"line_id"}
    for name, json_type in sorted(
        field_rows, key=lambda row: (row[0].lower(), row[0].swapcase())
    ):
        column = re.sub(r"[^A-Za-z0-9_]", "_", name) or "_"
        while column.lower() in used_names:
            column += f"_{len(fields)}"
        used_names.add(column.lower())
        fields.append(InferredField(name, json_type, column))
    return fields


def build_typed_table(parsed: DataFrame, fields: list[InferredField]) -> DataFrame:
    """Return `line_id` and one typed column per field. Missing keys and JSON nulls become null."""
    with_field_map = with_expensive_column(
        parsed, "by_key", F.map_from_arrays("members.key", "members.value")
    )
    values = (
        F.try_element_at("by_key", F.lit(field.name)).cast(_TYPES[field.stored_as])
        for field in fields
    )
    return with_field_map.select("line_id", *values).toDF(
        "line_id", *(field.column for field in fields)
    )


def unpivot_non_null_cells(table: DataFrame, fields: list[InferredField]) -> DataFrame:
    """Unpivot a typed table's non-null cells into `line_id, feature, json_type` and one value column per type."""
    cell_schema = (
        "STRUCT<feature: STRING, json_type: STRING, "
        + ", ".join(f"{k}_value: {t}" for k, t in _TYPES.items())
        + ">"
    )

    def build_cell(field: InferredField) -> Column:
        values = (
            F.col(field.column) if json_type == field.stored_as else F.lit(None)
            for json_type in _TYPES
        )
        cell_struct = F.struct(F.lit(field.name), F.lit(field.json_type), *values).cast(
            cell_schema
        )
        return F.when(F.isnotnull(field.column), cell_struct)

    return table.select(
        "line_id",
        F.inline(
            F.array_compact(
                F.array(*map(build_cell, fields), F.lit(None).cast(cell_schema))
            )
        ),
    )
