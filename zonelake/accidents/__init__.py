"""Road accident data: cleaning, quality checks, corrections, statistics and spatial analysis."""
