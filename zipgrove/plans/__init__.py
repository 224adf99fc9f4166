"""Registry queries: side-effect-free functions that build results from the registry's tables."""
