"""Storage for job outputs: snapshots, result tables and intermediate tables."""
