"""Column expressions: dates, text, keys and safe casts, all native to Catalyst."""
