"""DataFrame-to-DataFrame transformations that write only temporary data."""
