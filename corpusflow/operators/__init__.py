"""DataFrame-in, DataFrame-out operators: cleaning, profiles, sampling, features, classifier, evaluation."""
