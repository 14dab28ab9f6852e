"""Reading the catalogue tables and writing delimited text results."""

from marquee.sources.catalogue import SCHEMAS, read_table, table_path
from marquee.sources.text_sink import delimited_lines, format_value, write_lines

__all__ = ["SCHEMAS", "read_table", "table_path", "delimited_lines", "format_value", "write_lines"]
