"""Marketplace analytics: brand, store and product rankings built from crawled SKU and product snapshots."""
