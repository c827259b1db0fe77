"""Reports on members beyond the feature table: spending, engagement, holdings and connections."""
