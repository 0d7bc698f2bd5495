"""Models: the gradient-descent fare line, the embedding network, and their storage."""
