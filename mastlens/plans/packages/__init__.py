"""Data package purchases: features per site, recommendations and similar sites."""
