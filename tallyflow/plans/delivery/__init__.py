"""Publish reports as CSV with ready markers, and audit the deliveries."""
