"""DataFrame-to-DataFrame transformations. None of them depends on the system time."""
