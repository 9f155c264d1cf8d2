"""Retail outlets: monthly activity and the optimum outlet count per site."""
