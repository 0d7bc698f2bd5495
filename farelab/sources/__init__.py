"""Readers for the trip, tracking and registry tables, and trip CSV ingestion."""
