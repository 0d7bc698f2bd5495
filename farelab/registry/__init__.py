"""Model registry: versions, aliases and promotion decisions as tables."""
