"""Crawl logic, implemented as transformations of the run, request and capture tables."""
