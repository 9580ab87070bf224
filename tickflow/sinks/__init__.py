"""Writers for tables, topics and job notifications."""
