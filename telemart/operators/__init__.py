"""Relational operators built from DataFrame primitives: joins, validation, keys, sums."""
