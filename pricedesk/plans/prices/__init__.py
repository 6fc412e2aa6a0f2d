"""Jobs that maintain and analyze the price book."""
