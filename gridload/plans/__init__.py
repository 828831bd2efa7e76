"""Business logic expressed as DataFrame transformations. Nothing in this package writes to a target."""
