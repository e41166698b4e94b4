"""Writers: CSV datasets, keyed tables and relational databases."""
