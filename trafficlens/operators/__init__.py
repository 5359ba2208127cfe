"""Reusable DataFrame -> DataFrame transforms: filters, epoch counts, size
histograms and bands, and frame sessionisation."""
