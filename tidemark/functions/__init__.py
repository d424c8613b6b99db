"""Column expressions: file names, JSON envelopes, rates and tiers."""
