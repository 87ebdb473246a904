"""DataFrame operators: normalise, load incrementally, check, search."""
