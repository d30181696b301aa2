"""Reading the parking tables and feeds with fixed schemas, and writing snapshots and exports."""
