"""Table readers, file sources and sinks."""

from dugout.sources.tables import Tables, read_people, read_table

__all__ = ["Tables", "read_people", "read_table"]
