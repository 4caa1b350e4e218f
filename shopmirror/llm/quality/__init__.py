"""Document quality scoring with a line-level conditional random field."""
