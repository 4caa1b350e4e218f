"""Row-level listings for verifying report figures or exporting tables."""
