"""Models that estimate the goals and wins of a completed match from its in-match statistics."""
