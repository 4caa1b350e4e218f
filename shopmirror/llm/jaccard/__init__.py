"""Near-duplicate document detection using Jaccard similarity of word shingles."""
