"""Jobs, composed plans and ready-made queries."""
