"""Models fitted to tweets: sentiment classifiers, word valences, topics and regressions."""
