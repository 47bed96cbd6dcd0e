"""DataFrame operators: fact building, enrichment, rates, species, statistics."""
