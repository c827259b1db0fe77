"""The seven member features, computed nightly, for past dates, or incrementally from changes."""
