"""DataFrame-in, DataFrame-out building blocks and algorithms."""
