"""Business queries, measures and extracts built on the star schema."""
