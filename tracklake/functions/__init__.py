"""Column expressions: identifiers, URI and catalog-location parsing, SQL functions."""
