"""Build, update, repair and version the shifts table."""
