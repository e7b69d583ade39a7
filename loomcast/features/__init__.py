"""Feature engineering on raw product rows. All transforms are fitted on history only, then applied to new products."""
