"""Analytical queries on the star schema: data exploration, sales and customer behaviour."""
