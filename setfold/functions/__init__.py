"""Column expressions shared by the operators: splitting, set values, Jaccard, seeded hashes."""
