"""Writers for exports and stored tables."""
