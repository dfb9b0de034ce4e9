"""Storage layout, reads and safe writes for zones and tables."""
