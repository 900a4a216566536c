"""Table storage: atomically published warehouse layers and shared scratch space."""
