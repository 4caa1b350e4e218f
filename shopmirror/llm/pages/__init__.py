"""URL filtering and main-text extraction for web pages."""
