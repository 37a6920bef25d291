"""DataFrame-to-DataFrame operators. They never read the clock: every time
bound (``since``, ``as_of``) is an argument."""
