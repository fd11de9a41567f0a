"""Table operators over bar rows, histories and feature tables."""
