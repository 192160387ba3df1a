"""Claim-level and provider-level features."""
