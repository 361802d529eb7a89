"""Jobs that update stored tables incrementally with each load instead of recomputing them."""
