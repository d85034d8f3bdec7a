"""Detect spelling variants of names that exact deduplication treats as different people."""
