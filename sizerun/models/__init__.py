"""Statistical models of the catalog. Predictive models are never trained on their test split."""
