"""Jobs that compare and sync snapshots with the live tables."""
