"""Reports, estimates and models over the star schema."""
