"""Jobs that merge pages with metadata, audit that merge, and report on the merged films."""
