"""DataFrame transformations and reports that do not read from or write to named storage paths."""
