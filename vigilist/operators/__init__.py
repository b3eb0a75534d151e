"""Generic, skew-resistant DataFrame operators with no watchlist-specific logic."""
