"""Jobs that write: the warehouse, loads, backfill, snapshot and dashboard refresh."""
