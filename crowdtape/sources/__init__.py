"""Readers for scraper output, bulk archives and exchange feeds."""
