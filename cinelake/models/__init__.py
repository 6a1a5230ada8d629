"""Imputation, clustering and recommendation models for the catalogue."""
