"""DataFrame-to-DataFrame operators of the ratings and listing flows."""
