"""Tests of the assumptions that the warehouse is modelled on, and lists of lines for a person to review."""
