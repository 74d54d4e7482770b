"""Constraint checks that must pass before publishing, and pre-load audits of an export."""
