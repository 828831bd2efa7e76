"""Target table definitions and their storage backends."""
