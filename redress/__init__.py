"""Spark-native analytics for consumer-finance complaint extracts.

The package cleans raw complaint extracts, draws reproducible hash-based
samples, computes trend, company, regional and emerging-risk reports, and
trains and evaluates an explainable relief model, all as DataFrame plans.

Layout:
    functions  column expressions (text, dates, ids, hashing, rounding)
    sources    table readers, ZIP archive landing, exports and stored tables
    operators  DataFrame -> DataFrame steps (cleaning, sampling, reports, model)
    plans      whole jobs over the landed tables, one per published query
    streaming  Structured Streaming ingestion of daily update batches
"""

__all__ = ["schema"]
