"""Raw feed sources, schemas and table storage."""
