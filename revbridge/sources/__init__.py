"""Reading and writing the raw extracts and the stored marts."""

from revbridge.sources.tables import RawTables, read_raw, read_table

__all__ = ["RawTables", "read_raw", "read_table"]
