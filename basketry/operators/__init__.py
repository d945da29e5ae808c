"""DataFrame operators: silver derivations, joins, reports, ranking, quality rules, merges."""
