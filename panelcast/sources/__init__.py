"""Table scans with explicit schemas, and table sinks."""

from panelcast.sources.tables import (
    HOTELS_SCHEMA,
    MARKETS_SCHEMA,
    OCCUPANCY_SCHEMA,
    SEARCH_SCHEMA,
    read_hotels,
    read_markets,
    read_occupancy_reports,
    read_search_interest,
    table_path,
)
from panelcast.sources.sinks import is_finished, read_table, write_table
