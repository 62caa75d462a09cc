"""Jobs that profile and clean scraped pages and compare them with later scrapes."""
