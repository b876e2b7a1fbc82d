"""Analyses of a city's population register, which counts residents by section and age."""
