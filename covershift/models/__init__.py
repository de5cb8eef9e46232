"""Statistical models, nearest-neighbor search and approximate summaries of delivery data."""
