"""Read source tables by logical name and validate them against their declared schemas."""
