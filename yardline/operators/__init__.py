"""Generic DataFrame operators with no football-specific logic. Callers supply the column names."""
