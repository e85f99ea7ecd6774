"""Reusable DataFrame operators: rule builders, the validation gate, as-of
lookups, first-load selection, distributed dense ids, seeding and constraints."""
