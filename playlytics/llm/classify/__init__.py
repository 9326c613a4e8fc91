"""Small neural classifiers, trained in NumPy on a bounded sample and applied on the executors."""
