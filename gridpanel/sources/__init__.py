"""Raw-table scans, API fetches and payload decoding."""
