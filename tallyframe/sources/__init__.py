"""Where tables come from: stored tables, format-named loads, caller-side values, JSON Lines."""
