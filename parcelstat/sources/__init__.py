"""Sources and sinks: declared raw schemas, readers and table writers."""

from parcelstat.sources.raw import (RAW_GRAIN, RAW_KEYS, RAW_SCHEMAS, RAW_TABLES, RawTables,
                                    read_raw, source_tables, source_tag)
from parcelstat.sources.sinks import write_many, write_observed, write_table
from parcelstat.sources.versions import current_version, read_if_written, read_table

__all__ = ["RAW_GRAIN", "RAW_KEYS", "RAW_SCHEMAS", "RAW_TABLES", "RawTables", "current_version",
           "read_if_written", "read_raw", "read_table", "source_tables", "source_tag", "write_many", "write_observed", "write_table"]
