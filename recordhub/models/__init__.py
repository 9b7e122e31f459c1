"""Statistical models over records, files and usage."""
