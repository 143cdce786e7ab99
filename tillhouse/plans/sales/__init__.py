"""Revenue and product reports over orders deduplicated to their latest version."""
