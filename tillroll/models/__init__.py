"""Models trained on order data. Predictive models are evaluated on held-out dates."""
