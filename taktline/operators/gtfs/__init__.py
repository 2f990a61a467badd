"""Export the warehouse as GTFS tables, either filtered to active service or in full."""
