"""Column expressions built from Spark functions: text cleaning and value parsing."""
