"""Raw tables of the web shop and how to read them."""

from martkit.sources.tables import SCHEMAS, read_source

__all__ = ["SCHEMAS", "read_source"]
