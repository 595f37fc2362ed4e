"""User activity metrics over the full betting history: streaks, retention, trading pace and audience size."""
