"""Column functions: recodes, bins and numeric helpers, all native Spark expressions."""
