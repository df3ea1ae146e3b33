"""DataFrame-to-DataFrame operators: account graph, features, statistics, model, explanations, lists."""
