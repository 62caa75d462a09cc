"""Jobs that analyse the cast and crew listed on film pages."""
