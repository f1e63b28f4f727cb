"""Fetch product reviews, parse the responses and find each product's earliest review."""
