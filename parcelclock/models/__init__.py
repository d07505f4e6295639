"""Statistical models of routes and remedies, trained and applied on the cluster."""
