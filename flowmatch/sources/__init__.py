"""Inputs: table readers, capture files and rule feeds."""
