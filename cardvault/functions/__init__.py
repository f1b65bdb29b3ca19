"""Column expressions: name parsing, slugs, classification and typed coercion."""
