"""Reading sources and publishing warehouse tables."""
