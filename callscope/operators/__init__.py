"""Table-level operators: pure ``DataFrame -> DataFrame`` transformations."""
