"""Structured Streaming versions of staging and the live dashboard figures."""
