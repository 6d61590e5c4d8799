"""Match participants and player statistics derived from the rosters."""
