"""Trip-specific plans: the star schema, reports, history loads, graphs and models."""
