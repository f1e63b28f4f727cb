"""Storage I/O: input tables, published tables, the JSON archive and JDBC."""
