"""Reusable DataFrame operators (relational building blocks) and table
maintenance writes over Parquet."""
