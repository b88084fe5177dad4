"""Inputs: fixed schemas, schema-checked readers and page snapshots."""

from vitrina.sources.schemas import SCHEMAS, schema_differences
from vitrina.sources.snapshot import SNAPSHOTS, SnapshotStore
from vitrina.sources.jdbc import JdbcShopTables, JdbcSource, read_jdbc_table
from vitrina.sources.tables import SchemaMismatch, ShopTables, open_tables, read_table
from vitrina.sources.versions import VersionedTable

__all__ = ["SCHEMAS", "schema_differences", "SNAPSHOTS", "SnapshotStore",
           "SchemaMismatch", "ShopTables", "open_tables", "read_table", "JdbcShopTables",
           "JdbcSource", "read_jdbc_table", "VersionedTable"]
