"""Reports for data stewards and investigators."""
