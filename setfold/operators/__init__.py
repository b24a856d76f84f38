"""Relational operators over sets: preparation, statistics, clustering, reports, pairs."""
