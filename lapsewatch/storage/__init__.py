"""Storage for intermediate tables, committed outputs and dated reports."""
