"""Transformations from raw listings to the base reporting tables: size rows, offers, products."""
