"""The warehouse data model: cleaning rules, star schema, and customer and product reports."""
