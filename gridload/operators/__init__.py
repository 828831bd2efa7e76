"""Domain-agnostic table operators: ranking, joins, merges, rules and cursors."""
