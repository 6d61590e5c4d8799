"""Generic DataFrame operators, parameterized by column name and free of match-specific logic."""
