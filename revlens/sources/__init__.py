"""Reading and writing review tables, JSON deliveries and landed files."""
