"""Column expressions built from Spark's own functions; nothing here runs Python per row."""
