"""Source tables: declared schemas, Parquet and JDBC readers, and columnar snapshots."""

from revexport.sources.schemas import FIELD_TABLES, SCHEMAS, SINGLE_VALUED_FIELDS
from revexport.sources.tables import SchemaMismatch, SourceTables

__all__ = ["FIELD_TABLES", "SCHEMAS", "SINGLE_VALUED_FIELDS", "SchemaMismatch", "SourceTables"]
