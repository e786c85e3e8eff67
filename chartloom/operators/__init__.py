"""DataFrame transformations for extraction and scoring."""
