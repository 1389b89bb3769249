"""Jobs: table maintenance, hourly batches, backfills, refreshes, sinks."""
