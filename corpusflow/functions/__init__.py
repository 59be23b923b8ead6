"""Column expressions built from Spark built-ins: text cleaning, tokens, seeded hashes, stop words."""
