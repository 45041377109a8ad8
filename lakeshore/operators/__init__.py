"""General DataFrame operators: cleaning, quality rules, modelling, synthesis and merges."""
