"""Sources and sinks: delivered tables and files in, layered warehouse tables out."""

from starhouse.sources.tables import TableStore, conform_schema, read_source

__all__ = ["TableStore", "read_source", "conform_schema"]
