"""DataFrame transformations for validating, scoring and analysing ratings."""
