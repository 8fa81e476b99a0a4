"""Readers and writers: Parquet tables with declared schemas, CSV, table sinks."""
from promoscope.sources.tables import (
    CUSTOMERS_SCHEMA, MEMBER_CHANGES_SCHEMA, OFFER_REVISIONS_SCHEMA, OFFERS_SCHEMA,
    PROCESSED_EVENTS_SCHEMA, RAW_EVENTS_SCHEMA, RAW_TABLES, Tables, read_table,
)

__all__ = [
    "CUSTOMERS_SCHEMA", "MEMBER_CHANGES_SCHEMA", "OFFER_REVISIONS_SCHEMA", "OFFERS_SCHEMA",
    "PROCESSED_EVENTS_SCHEMA", "RAW_EVENTS_SCHEMA", "RAW_TABLES", "Tables", "read_table",
    
]
