"""Score documents with a recurrent language model trained on the corpus."""
