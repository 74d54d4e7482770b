"""End-to-end jobs that modify a warehouse. Each publishes its changes atomically."""
