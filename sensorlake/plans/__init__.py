"""Compositions of the operators into the jobs users run."""
