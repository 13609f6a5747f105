"""Column expressions: lenient parsing, key normalisation and segment rules."""
