"""Reading, loading and exporting the shop tables."""
