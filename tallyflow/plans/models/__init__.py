"""Models fitted to delivered data to generate more realistic populations than uniform sampling does."""
