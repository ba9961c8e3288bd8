"""Iterative analyses of the citation and co-authorship graphs."""
