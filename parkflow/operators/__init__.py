"""DataFrame -> DataFrame operators over the parking tables, grouped by subject."""
