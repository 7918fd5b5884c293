"""Estimation: approximate quantiles, route-based mileage, expected prices and late delivery risk."""
