"""Column expressions: deterministic random draws, text matching, date arithmetic, constants."""
