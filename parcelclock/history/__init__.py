"""Change tracking across exports, and maintenance of the persisted tables built from them."""
