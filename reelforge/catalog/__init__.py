"""Business rules for the film catalogue, as DataFrame transformations with no I/O."""
