"""DataFrame-to-DataFrame transformations, the same for batch and for each stream batch."""
