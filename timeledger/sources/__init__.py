"""Sources and sinks: landed feeds, CSV files, staging and warehouse tables."""

from timeledger.sources.landing import Landing, read_feed, read_lookup, distinct_lines
from timeledger.sources.csv import read_csv_feed, conform_feed
from timeledger.sources.staging import StagingTable

__all__ = ["Landing", "read_feed", "read_lookup", "distinct_lines", "read_csv_feed", "conform_feed", "StagingTable"]
