"""Distributed building blocks Spark does not ship: global ranks, tiles, histograms, ROC."""
