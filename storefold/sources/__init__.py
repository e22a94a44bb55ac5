"""Raw table schemas and readers, status references, and table sinks."""

from storefold.sources.lookups import (
    order_status_reference,
    payment_status_reference,
    read_lookup,
)
from storefold.sources.raw import Sources, read_raw, read_source, table_location, visible_at
from storefold.sources.schemas import LOAD_STAMP, NATURAL_KEY, RAW_SCHEMAS
from storefold.sources.sinks import overwrite_partitions, publish_view, store_failures, write_table

__all__ = [
    "LOAD_STAMP", "NATURAL_KEY", "RAW_SCHEMAS", "Sources", "order_status_reference",
    "overwrite_partitions", "payment_status_reference", "publish_view", "read_lookup",
    "read_raw", "read_source", "store_failures", "table_location", "visible_at", "write_table",
]
