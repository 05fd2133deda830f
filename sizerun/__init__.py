"""Catalog cleansing and size-availability analytics for crawled retail listings.

An *offer* is one product page in one colour at one retailer, and a *listing* is a snapshot of it
from one crawl. A *size row* is one size that a listing offers, cleaned, classified and scored.
"""

from sizerun.rules import DEFAULT_RULES, CatalogRules

__all__ = ["DEFAULT_RULES", "CatalogRules"]
