"""Sales analytics: reports, dashboard panels and warehouse tables."""
