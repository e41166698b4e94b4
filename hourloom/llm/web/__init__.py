"""Main text extraction from web pages."""
