"""Typed access to the raw tables and the table edits the reports need."""

from storelens.sources.schemas import SCHEMAS
from storelens.sources.tables import (
    TableStore,
    delete_where,
    read_table,
    retype,
    update_where,
    values,
)

__all__ = ["SCHEMAS", "TableStore", "delete_where", "read_table", "retype", "update_where", "values"]
