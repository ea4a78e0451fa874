"""Feed sources and warehouse tables."""
