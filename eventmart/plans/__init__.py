"""Composite jobs: staging, modelling, publishing and refreshing the warehouse."""
