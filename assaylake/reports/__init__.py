"""Read-only analyses of sales, customers, data quality and the lake itself."""
