"""Models trained on listens. Predictive models train only on data strictly before a cutoff date."""
