"""Jobs that process the metadata export."""
