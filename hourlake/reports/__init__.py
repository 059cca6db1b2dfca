"""Reports on ingested actions. Each takes a DataFrame of lake rows and returns a DataFrame."""
