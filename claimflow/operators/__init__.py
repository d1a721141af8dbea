"""DataFrame-to-DataFrame operators of the claim intake."""
