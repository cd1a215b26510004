"""Column functions: comparison keys, time parsing and name similarity."""
