"""A first look at tables: their smallest rows by key, as JSON text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Trusted table -> key columns that order its preview.
PREVIEW_KEYS = {
    "parliaments": ["parliament_id"],
    "institutes": ["institute_id"],
    "taskers": ["tasker_id"],
    "methods": ["method_id"],
    "parties": ["party_id"],
    "surveys": ["survey_id", "party_id"],
}


def preview(tables: dict[str, DataFrame], rows: int = 20) -> DataFrame:
    """``table_name, position, row_json`` for the ``rows`` smallest keys of each table.

    ``orderBy(...).limit(n)`` keeps a top-n per partition and merges them, so the
    preview of a large table moves at most n rows per partition.
    """
    parts = []
    for name, df in tables.items():
        keys = PREVIEW_KEYS[name]
        head = df.orderBy(*keys).limit(rows)
        as_json = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
        parts.append(
            head.select(
                F.lit(name).alias("table_name"),
                F.row_number().over(Window.orderBy(*keys)).cast("int").alias("position"),
                as_json.alias("row_json"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
