"""Point-in-time features for both teams before each match."""
