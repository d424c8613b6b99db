"""DataFrame operators: archive scan and validation, first-wins de-duplication,
the file manifest, the star schema and load checks."""
