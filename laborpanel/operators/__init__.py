"""Relational building blocks over grids, the raw zone, the processed table and load records."""
