"""DataFrame-to-DataFrame building blocks of the fare workflow."""
