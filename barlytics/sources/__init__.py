"""Bar data sources: landed tables, message topics and historical replays."""
