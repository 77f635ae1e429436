"""Reading landed feeds and stored tables."""
