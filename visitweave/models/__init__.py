"""Models trained on visits and encounters."""
