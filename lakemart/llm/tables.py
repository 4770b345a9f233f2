"""Arrow tables from rows that tasks build one by one."""

from __future__ import annotations

import pyarrow as pa

_TYPES = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}


def as_table(rows: list[tuple], schema: str) -> pa.Table:
    """The rows as a table, with a schema such as ``"doc long, text string"``; no rows give an empty table."""
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.table({name: pa.array(column, _TYPES[kind]) for (name, kind), column in zip(fields, columns)})
