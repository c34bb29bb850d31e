"""Readers with declared schemas and writers for the catchment tables."""

from catchment.sources.tables import SCHEMAS, nan_to_null, read_table, table_exists
