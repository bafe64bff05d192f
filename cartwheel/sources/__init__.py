"""Reading the shop extracts, catalog tables, seed rows, JDBC and table layouts."""

from cartwheel.sources.extracts import ShopTables, extract_path, read_extract, read_shop

__all__ = ["ShopTables", "extract_path", "read_extract", "read_shop"]
