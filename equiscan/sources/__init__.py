"""Readers of the stored and landed tables, with the cleaning each source needs."""

from equiscan.sources.tables import (
    load_bars,
    load_securities,
    read_table,
    scan_bars,
    scan_securities,
    table_path,
)

__all__ = ["load_bars", "load_securities", "read_table", "scan_bars", "scan_securities", "table_path"]
