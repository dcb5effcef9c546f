"""Composite jobs: the star built from the landings, the landing-by-landing warehouse load, exports."""
