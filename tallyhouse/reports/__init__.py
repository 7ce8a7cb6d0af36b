"""Spend reports built on the star schema. Credits and duplicate lines are included unless otherwise noted."""
