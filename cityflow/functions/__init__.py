"""Column builders evaluated inside Spark's generated code: no Python runs per row."""
