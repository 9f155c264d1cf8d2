"""Airtime recharges (top-ups) by channel, denomination and site."""
