"""Tillhouse: load raw retail invoice exports into a validated star schema and run analytics."""

__version__ = "0.1.0"
