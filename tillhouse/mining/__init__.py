"""Market basket analysis, product entity resolution and warehouse note clustering."""
