"""DataFrame and series transformations, independent of table reads and storage paths."""
