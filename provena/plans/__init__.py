"""Queries and jobs over the facility directory and the desk's curation logs."""
