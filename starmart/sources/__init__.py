"""Readers of the shop's raw feeds, stored API responses and crew rosters."""
