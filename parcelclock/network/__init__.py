"""Graph analysis of the route network, with cities as nodes."""
