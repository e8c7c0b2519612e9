"""Roll rates, twelve-month projections and stress scenarios."""
