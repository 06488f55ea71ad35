"""DataFrame transformations. Cutoffs and the current time are always passed in as arguments."""
