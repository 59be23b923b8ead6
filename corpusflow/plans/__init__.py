"""Multi-step jobs that chain operators: train, evaluate, interpret, and the full analysis run."""
