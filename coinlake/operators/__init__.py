"""DataFrame -> DataFrame operators: standardization, deduplication, dimension logic, marts,
quality rules, profiles and analyses."""
