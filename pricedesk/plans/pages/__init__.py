"""Jobs that process captured pages and their URLs."""
