"""Analyses beyond the marts: outcomes, patient journeys, finance, comorbidity, transfers, models."""
