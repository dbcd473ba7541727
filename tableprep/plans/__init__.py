"""Jobs: path-based conversions and ready-made jobs over a folder of tables."""
