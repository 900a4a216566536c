"""Statistical estimates and machine learning models built from the order history."""
