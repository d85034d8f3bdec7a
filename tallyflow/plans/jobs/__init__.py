"""End-to-end jobs invoked by the CLI."""
