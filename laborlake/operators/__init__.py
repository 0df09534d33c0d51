"""DataFrame -> DataFrame building blocks: codebook lookups, survivors,
movement counting, series windows and statistics."""
