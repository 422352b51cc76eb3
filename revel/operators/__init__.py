"""DataFrame -> DataFrame building blocks.  Column names, keys and paths
are arguments; nothing here knows the review schema."""
