"""Analyses, audits and models, implemented as DataFrame transformations over the screener's tables."""
