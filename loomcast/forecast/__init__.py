"""Weekly forecasts and production quantities, and their evaluation against plans and actual sales."""
