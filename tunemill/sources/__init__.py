"""Reading input tables and writing shards, reports and restartable state."""
