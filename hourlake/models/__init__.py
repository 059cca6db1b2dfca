"""Models trained on ingested actions. Predictive models train only on data before a cutoff."""
