"""Column-level functions: calendar fields, skill metrics, seeded hashing, the normal quantile."""
