"""DataFrame transformations that process all clusters at once and never mutate their input."""
