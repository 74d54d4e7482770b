"""Models trained with MLlib and evaluated on a holdout set of the warehouse's most recent days."""
