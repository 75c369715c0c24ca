"""Statistical models fitted to the whole fleet."""
